"""Heuristic quality filters, run as a cascade that short-circuits at the first rule to reject a text.

Rule order affects cost but not which texts are kept. Rules are profiled on a sample and run in descending order of
rejections per second.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puddlecast.llm.batches import apply_text_udf, text_or_empty, rebatch_by_text_bytes
from puddlecast.llm.measures import TextMeasures


class QualityRule(NamedTuple):
    """A named quality check. ``rejects`` returns a boolean mask of the texts in a batch that fail it."""

    name: str
    rejects: Callable[[TextMeasures], np.ndarray]


class RuleProfile(NamedTuple):
    """Rejection count and CPU time for a rule run in isolation on the sample."""

    rule: QualityRule
    rejected: int
    seconds: float


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    QualityRule("too_short", lambda stats: stats.n_words < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda stats: 100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words,
    ),
    QualityRule("repeated_lines", lambda stats: 2 * stats.n_dup_lines > stats.n_lines),
    QualityRule("many_symbols", lambda stats: 4 * stats.n_symbols > stats.n_words),
    QualityRule(
        "odd_word_length",
        lambda stats: (stats.word_chars < 2 * stats.n_words)
        | (stats.word_chars > 20 * stats.n_words),
    ),
    QualityRule("few_letters", lambda stats: 2 * stats.n_letters < stats.word_chars),
    QualityRule("shouting", lambda stats: 5 * stats.n_capitals > 3 * stats.n_letters),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> list[RuleProfile]:
    """Profile each rule in isolation on the executors, using about ``sample_rows`` texts sampled across ``docs``."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            for rule_index, rule in enumerate(rules):
                start_time = time.thread_time()
                rejected = int(rule.rejects(TextMeasures(batch["text"])).sum())
                seconds = time.thread_time() - start_time
                yield pa.record_batch(
                    {"rule": [rule_index], "rejected": [rejected], "seconds": [seconds]}
                )

    sample = docs.select(text_or_empty().alias("text")).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    batch_stats = sample.mapInArrow(
        profile_batches, "rule bigint, rejected bigint, seconds double"
    )
    totals = {
        row[0]: row[1:]
        for row in batch_stats.groupBy("rule")
        .agg(F.sum("rejected"), F.sum("seconds"))
        .collect()
    }
    return [
        RuleProfile(rule, *totals.get(rule_index, (0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> list[QualityRule]:
    """Sort ``rules`` by rejections per CPU second, descending. Ties keep their order, as all rules do on empty input."""
    profiles = profile_rules(docs, rules, sample_rows)
    return [
        profile.rule
        for profile in sorted(
            profiles, key=lambda p: -p.rejected / max(p.seconds, 1e-9)
        )
    ]


def evaluate_cascade(
    cascade: Sequence[QualityRule],
    text: Column | str = "text",
    report: Sequence[str] = (),
) -> Column:
    """Return a struct column with ``kept``, ``rejected_by`` (the first failing rule) and the measures in ``report``.

    Reported measures are computed for every text; others only as needed. A null text is treated as empty (zero words).
    Texts are never truncated, and ``kept`` is evaluated independently for each row.
    """
    fields = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} bigint" for name in report)]
    )
    return apply_text_udf(
        partial(_run_cascade, cascade, report), f"struct<{fields}>", text
    )


def filter_by_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Keep the rows of ``docs`` whose ``text`` passes every rule. Duplicate rows are preserved."""
    return docs.filter(evaluate_cascade(plan_cascade(docs, rules))["kept"])


def _run_cascade(
    cascade: Sequence[QualityRule], report: Sequence[str], texts: pa.Array
) -> pa.Array:
    measures, remaining = TextMeasures(texts), np.arange(len(texts))
    reported = {name: getattr(measures, name).astype(np.int64) for name in report}
    first_failed_rule = np.full(len(texts), len(cascade))
    for rule_index, rule in enumerate(cascade):
        if len(remaining) and (rejected := rule.rejects(measures)).any():
            first_failed_rule[remaining[rejected]] = rule_index
            measures, remaining = (
                measures.of(np.flatnonzero(~rejected)),
                remaining[~rejected],
            )
    rule_names = pa.array([*(rule.name for rule in cascade), None], pa.string())
    fields = {
        "kept": first_failed_rule == len(cascade),
        "rejected_by": rule_names.take(first_failed_rule),
    } | reported
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
