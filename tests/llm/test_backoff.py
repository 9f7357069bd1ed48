"""Test n-gram backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from puddlecast.llm.backoff import compute_backoff_scores
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

CORPUS = [
    *((n, generate_text(n % 25, 4 * n, "a b")) for n in range(40)),
    *make_edge_case_rows(long_words=5000),
]


def marked(text):
    return (" begin", *split_words(text, lower=True), " end")


def count_reference_ngrams(texts, order):
    counts = Counter()
    for words in map(marked, texts):
        counts.update(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        counts[()] += len(words) - 1
    return counts


def reference_score(text, counts, order):
    def score_ngram(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (counts[()] + 2)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = marked(text)
    log_score = sum(
        math.log10(score_ngram(words[max(end - order, 0) : end]))
        for end in range(2, len(words) + 1)
    )
    return len(words) - 2, log_score, 10 ** (-log_score / (len(words) - 1))


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 1024), (3, 1024), (4, 3)])
def test_scores_use_leave_one_out_counts(cluster, order, max_fan_out):
    counts = count_reference_ngrams([text for _, text in CORPUS], order)
    expected = [
        (
            doc_id,
            *reference_score(
                text, counts - count_reference_ngrams([text], order), order
            ),
        )
        for doc_id, text in CORPUS
    ]
    scores_df = compute_backoff_scores(
        documents(cluster, CORPUS),
        order=order,
        block_bytes=3000,
        max_fan_out=max_fan_out,
    )
    assert_same_rows(scores_df.collect(), expected)


@pytest.mark.parametrize("training", [CORPUS[::3], []])
def test_scores_use_training_corpus_counts(spark, training):
    counts = count_reference_ngrams([text for _, text in training], 3)
    scores_df = compute_backoff_scores(
        documents(spark, CORPUS),
        documents(spark, training),
        block_bytes=9000,
        max_fan_out=4,
    )
    assert_same_rows(
        scores_df.collect(),
        [(doc_id, *reference_score(text, counts, 3)) for doc_id, text in CORPUS],
    )


def test_score_matches_hand_computed_value(spark):
    scores_df = compute_backoff_scores(
        documents(spark, [(1, "A b d")]), documents(spark, [(1, "a b c"), (2, "b d")])
    )
    # "a" starts one of two texts, "b" always follows it, "a b d" backs off to "b d", and "b d" always ends a text.
    assert rows(scores_df, "log10_score") == [
        (pytest.approx(math.log10(1 / 2 * 1 * 0.4 / 2 * 1)),)
    ]


def test_empty_input_returns_no_scores(spark):
    assert rows(compute_backoff_scores(documents(spark, []))) == []


def test_texts_requests_and_responses_are_each_shuffled_once(spark, capsys):
    scores_df = compute_backoff_scores(documents(spark, CORPUS), block_bytes=9000)
    scores_df.collect()
    scores_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)
