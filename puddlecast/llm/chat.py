"""Split conversations into token-limited training windows, with each assistant text in the loss mask exactly once.

A turn is rendered as ``<|role|>\\ntext</s>\\n``. A control string inside a text is escaped with a backslash after its
first character. Strings that already look escaped get another one, so removing one backslash restores the original.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from puddlecast.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    text_or_empty,
    rebatch_by_text_bytes,
    limit_arrow_batch_bytes,
)
from puddlecast.llm.relations import broadcast_if_small
from puddlecast.llm.tokens import BroadcastTokenizer
from puddlecast.operators.running_totals import with_running_totals
from puddlecast.session import materialise

SYSTEM, ASSISTANT = "system", "assistant"
_TURN_END = "</s>\n"
# Matches the control strings of this and other common chat templates, excluding the leading `<` or `[`.
_CONTROL = r"\\*(?:\||/?s>|/?INST\]|/?SYS>>)"
_TO_ESCAPE = re.compile(rf"([<\[])(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(?={_CONTROL})")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)</s>\n", re.DOTALL)

_WINDOW = pa.schema(
    {
        "conv_id": pa.int64(),
        "conv_turns": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int64(),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
_AUDIT = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_WINDOW_OR_AUDIT = pa.unify_schemas([_WINDOW, _AUDIT])


@dataclass(frozen=True)
class WindowBudget:
    """The token limit of a window, and the limits on how much history it may repeat as context."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a window into ``(role, unescaped text)`` pairs."""
    return [
        (unquote(role), unescape(text)) for role, text in _TURN.findall(window_text)
    ]


def build_chat_windows(
    turns: DataFrame,
    tokenizer_file: str,
    budget: WindowBudget = WindowBudget(),
    section_turns: int = 1024,
) -> DataFrame:
    """Split the conversations in ``turns(conv_id, turn, role, text)`` into windows of whole turns.

    Each window repeats the conversation's opening system turn and the most recent turns as context, budget permitting,
    and then adds as many new turns as fit. Returns ``conv_id``, ``conv_turns`` (the conversation's total turn count),
    ``first_turn`` (the zero-based position of the first new turn), ``n_repeated`` (the number of context turns),
    ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans`` (the code-point ranges of the new assistant texts).
    Conversations are processed in sections of ``section_turns`` turns, so a very long one is spread across tasks.

    A turn that exceeds the budget is never truncated: it gets its own window, flagged ``over_budget``. A null text or
    role is treated as empty. Turns with a null ``turn`` sort last, ties are broken by role and text, and duplicate rows
    are kept. Rows with a null ``conv_id`` form one conversation. Empty input gives an empty result.
    """
    if not 0 <= budget.history_turns < section_turns:
        raise ValueError(
            "A section must be longer than the history that a window repeats"
        )
    limit_arrow_batch_bytes(turns.sparkSession)
    message_columns = [text_or_empty(name).alias(name) for name in ("role", "text")]
    typed_df = turns.select(col("conv_id").cast("bigint"), "turn", *message_columns)
    sections_df = _split_into_sections(
        typed_df, section_turns, budget.history_turns
    ).repartition("conv_id", "section")
    sorted_df = sections_df.sortWithinPartitions(
        "conv_id", "section", "position", *_turn_order()
    )
    format_partition = partial(
        _format_windows,
        BroadcastTokenizer(turns.sparkSession, tokenizer_file),
        budget,
        section_turns,
    )
    return sorted_df.drop("turn").mapInArrow(
        format_partition, from_arrow_schema(_WINDOW)
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests to verify that no turn was lost, changed or trained on twice.

    Returns ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each non-context turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped loss spans), ``formatted_chars`` and ``n_windows``.

    Windows may arrive in any order. A conversation that is complete, contiguous and in order within a partition is
    aggregated map-side, so only its digests are shuffled; duplicates of its windows appear as an extra row. Other
    conversations have their windows shuffled, and each is streamed through one task because hashing is sequential.
    """
    limit_arrow_batch_bytes(windows.sparkSession)
    preaggregated_df = windows.select(*_WINDOW.names).mapInArrow(
        _audit_map_side, from_arrow_schema(_WINDOW_OR_AUDIT)
    )
    sorted_df = preaggregated_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(_audit_reduce_side, from_arrow_schema(_AUDIT))


def _turn_order() -> list:
    return [asc_nulls_last("turn"), "role", "text"]


def _split_into_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn to its ``section``, and replicate it to later sections that may use it as context.

    Only multi-section conversations are numbered here; other turns have a null ``position`` and ``count``.
    """
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = broadcast_if_small(
        materialise(
            turn_counts.where(col("count") > section_turns), "long-conversations"
        )
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    position = col("position")
    short_df = turns.join(long_convs, join_condition, "left_anti").withColumn(
        "section", lit(0).cast("bigint")
    )
    numbered_df = with_running_totals(
        turns.join(long_convs, join_condition),
        _turn_order(),
        {"position": lit(1)},
        ["conv_id"],
    )

    max_section = floor((col("count") - 1) / section_turns)
    history_section = least(
        floor((position + history_turns) / section_turns), max_section
    )
    end_section = when(
        (position == 0) & (col("role") == SYSTEM), max_section
    ).otherwise(history_section)
    exploded_df = numbered_df.withColumn(
        "section", explode(sequence(floor(position / section_turns), end_section))
    )
    return short_df.unionByName(exploded_df.drop("long_id"), allowMissingColumns=True)


def _format_windows(
    tokenizer: BroadcastTokenizer,
    budget: WindowBudget,
    section_turns: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def render_turns() -> Iterator[dict]:
        for batch in rebatch_by_text_bytes(batches):
            turns = batch.to_pylist()
            texts = [
                f"<|{quote(turn['role'], safe='')}|>\n{escape(turn['text'])}{_TURN_END}"
                for turn in turns
            ]
            token_counts = tokenizer.encoder().encode(pa.array(texts))[1].tolist()
            for turn, text, n_tokens in zip(turns, texts, token_counts, strict=True):
                yield turn | {"text": text, "tokens": n_tokens}

    def generate_windows() -> Iterator[dict]:
        for (_, section), turns in groupby(
            render_turns(), itemgetter("conv_id", "section")
        ):
            yield from _build_section_windows(
                list(turns), section * section_turns, budget
            )

    return _to_record_batches(generate_windows(), _WINDOW)


def _build_section_windows(
    turns: list[dict], first_position: int, budget: WindowBudget
) -> Iterator[dict]:
    """Yield the windows of one section. ``turns`` starts with any context turns from earlier sections."""
    token_offsets = lengths_to_offsets([turn["tokens"] for turn in turns])
    has_system = turns[0]["role"] == SYSTEM and not turns[0]["position"]
    start = n_earlier = sum(
        turn["position"] is not None and turn["position"] < first_position
        for turn in turns
    )
    conv_fields = {
        "conv_id": turns[0]["conv_id"],
        "conv_turns": turns[0]["count"] or len(turns),
    }
    while start < len(turns):
        remaining_tokens = budget.tokens - turns[start]["tokens"]
        context_turns = (
            turns[:1]
            if has_system and start and turns[0]["tokens"] <= remaining_tokens
            else []
        )
        remaining_tokens -= sum(turn["tokens"] for turn in context_turns)
        history_start = np.searchsorted(
            token_offsets,
            token_offsets[start] - min(remaining_tokens, budget.history_tokens),
        )
        context_turns += turns[
            max(history_start, start - budget.history_turns, has_system) : start
        ]
        remaining_tokens = budget.tokens - sum(turn["tokens"] for turn in context_turns)
        stop = max(
            np.searchsorted(
                token_offsets, token_offsets[start] + remaining_tokens, "right"
            )
            - 1,
            start + 1,
        )
        yield conv_fields | _build_window(
            context_turns, turns[start:stop], first_position + start - n_earlier, budget
        )
        start = stop


def _build_window(
    context_turns: list[dict],
    new_turns: list[dict],
    first_turn: int,
    budget: WindowBudget,
) -> dict:
    length = sum(len(turn["text"]) for turn in context_turns)
    spans = []
    for turn in new_turns:
        body_start = length + turn["text"].index("\n") + 1
        length = length + len(turn["text"])
        if turn["role"] == ASSISTANT:
            spans.append({"start": body_start, "stop": length - len(_TURN_END)})
    n_tokens = sum(turn["tokens"] for turn in context_turns + new_turns)
    return {
        "first_turn": first_turn,
        "n_repeated": len(context_turns),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
        "text": "".join(turn["text"] for turn in context_turns + new_turns),
        "loss_spans": spans,
    }


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple]:
    return groupby(
        (row for batch in rebatch_by_text_bytes(batches) for row in batch.to_pylist()),
        itemgetter(*keys),
    )


def _audit_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each small run of windows that forms a complete conversation with its digests; pass the rest through."""

    def preaggregate() -> Iterator[dict]:
        for conv_id, group in _group_consecutive_rows(batches, "conv_id"):
            chunk = _take_row_chunk(group)
            digests = _compute_digests(conv_id, chunk)
            is_sorted = all(
                prev["first_turn"] < curr["first_turn"]
                for prev, curr in pairwise(chunk)
            )
            yield from (
                [digests | {"text": ""}]
                if is_sorted and digests["n_turns"] == chunk[0]["conv_turns"]
                else chunk
            )
            yield from group

    return _to_record_batches(preaggregate(), _WINDOW_OR_AUDIT)


def _audit_reduce_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_audit_rows() -> Iterator[dict]:
        for (conv_id, digest), group in _group_consecutive_rows(
            batches, "conv_id", "turns_sha256"
        ):
            yield from group if digest else [_compute_digests(conv_id, group)]

    return _to_record_batches(generate_audit_rows(), _AUDIT)


def _compute_digests(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["stop"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    } | counts


def _take_row_chunk(rows: Iterator[dict]) -> list[dict]:
    """Consume ``rows`` until their estimated size reaches ``SLICE_BYTES``, to bound task memory."""
    chunk, size = [], 0
    while size < SLICE_BYTES and (row := next(rows, None)):
        chunk.append(row)
        size += 256 + len(row.get("text", ""))
    return chunk


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := _take_row_chunk(rows):
        yield pa.RecordBatch.from_pylist(chunk, schema)
