"""Test text metrics against a pure-Python reference, plus the rule cascade and the additive classifier."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from puddlecast.llm.additive_model import fit_additive_model
from puddlecast.llm.measures import TextMeasures
from puddlecast.llm.quality_classifier import fit_quality_model, predict_quality_score
from puddlecast.llm.quality_rules import (
    RULES,
    QualityRule,
    evaluate_cascade,
    filter_by_rules,
    plan_cascade,
)
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
    split_words,
)

GOOD_TEXT = generate_text(1, 120)
# Deliberately corrupted texts, keyed by the first rule that each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(1, 20)] * 5),
    "repeated_lines": GOOD_TEXT.replace(" ", "\n--\n", 60) + "\n--" * 15,
    "many_symbols": GOOD_TEXT.replace(" ", " | "),
    "odd_word_length": GOOD_TEXT.replace(" ", "w" * 30 + " "),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "shouting": GOOD_TEXT.upper(),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdigit, text)),
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aÉ7#>💧\u00a0\x1c\x00\x0b\r\n\n  ", "a a a a ", "a b\n"])
        ).map("".join)
    )
)
def test_measures_match_reference_implementation(texts):
    measures = TextMeasures(pa.array(["skipped", *texts], pa.string())[1:])
    for name in reference_quality_metrics(""):
        assert getattr(measures, name).tolist() == [
            reference_quality_metrics(text)[name] for text in texts
        ], name


def test_each_rule_rejects_its_example_and_filtering_is_order_independent(spark):
    docs_df = documents(spark, enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()]))
    forward_result = evaluate_cascade(RULES)
    reversed_result = evaluate_cascade(RULES[::-1])
    results = rows(
        docs_df.select(
            "doc_id",
            forward_result["rejected_by"],
            forward_result["kept"],
            reversed_result["kept"],
        )
    )
    assert [row[1:] for row in results] == [
        (None, True, True),
        *((name, False, False) for name in LOW_QUALITY_TEXTS),
    ]


def test_cascade_short_circuits_on_rejection(spark):
    def fail_on_short_texts(measures):
        if measures.n_words.min() < 50:
            raise AssertionError
        return measures.n_words < 0

    result = evaluate_cascade([RULES[0], QualityRule("later", fail_on_short_texts)])
    assert (
        documents(spark, make_edge_case_rows())
        .coalesce(1)
        .filter(result["kept"])
        .count()
        == 5
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(measures):
        return measures.n_words + sum(range(3_000_000)) > 0

    rules = [
        QualityRule("idle", lambda measures: measures.n_words < 0),
        QualityRule("costly", expensive_predicate),
        RULES[0],
    ]
    docs_df = documents(spark, enumerate([GOOD_TEXT, "short"] * 20))
    assert [rule.name for rule in plan_cascade(docs_df, rules)] == [
        "too_short",
        "costly",
        "idle",
    ]
    assert plan_cascade(docs_df.limit(0), rules) == rules


def test_filter_keeps_valid_rows_unchanged(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert rows(filter_by_rules(docs_df)) == rows(docs_df.filter("length(text) > 200"))


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(features[:3000], labels[:3000], n_pairs=n_pairs)
        return model, np.mean(
            (model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert fit_and_evaluate(0)[1] < 0.6 and accuracy > 0.95
    assert list(model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]


def make_labels_df(spark, label_rows):
    return with_colliding_columns(
        create_small_dataframe(spark, label_rows, "doc_id bigint, quality int")
    )


def test_classifier_trains_on_bounded_sample_and_scores_every_row(spark):
    def make_text(doc_id):
        clean_text = generate_text(doc_id, 60 + doc_id % 50)
        return [
            clean_text.upper(),
            clean_text,
            clean_text.replace(" ", "### "),
            clean_text,
        ][doc_id % 4]

    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(200)),
        (1, 1),
        (1000, 0),
        (1001, None),
        (None, 0),
        (2, 7),
    ]
    docs_df = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(240)),
            *make_edge_case_rows(),
        ],
    )
    model = fit_quality_model(
        docs_df, make_labels_df(spark, label_rows), max_examples=120
    )
    scores = rows(docs_df.select("doc_id", predict_quality_score(model)))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 and math.isfinite(score) for _, score in scores
    )
    assert [round(score) for doc_id, score in scores if doc_id in range(200, 240)] == [
        0,
        1,
    ] * 20


def test_model_fitted_on_empty_input_scores_one_half(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert (
        rows(
            documents(spark, [(1, None), (2, GOOD_TEXT)]).select(
                predict_quality_score(model)
            )
        )
        == [(pytest.approx(0.5),)] * 2
    )
