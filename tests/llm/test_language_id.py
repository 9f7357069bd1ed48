"""Test language identification on synthetic languages, and Viterbi decoding against exhaustive search."""

from itertools import pairwise, product

import numpy as np
import pytest

from puddlecast.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language,
    viterbi,
)
from tests.helpers import rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SYLLABLES = {
    "north": "sk jor fe ald und ha en",
    "south": "la mi co ra ti zzo en",
    "east": "ба ко ми ре ту ша",
}


def generate_language_text(language, n_words, seed=500):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (n, generate_language_text(language, 80, n), language)
        for language in SYLLABLES
        for n in range(30)
    ]
    invalid_rows = [
        (1, None, "south"),
        (2, "", "south"),
        (3, "unlabelled", None),
        (4, "unknown", "und"),
    ]
    return fit_language_model(
        documents(spark, labelled_rows + invalid_rows), docs_per_language=20
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", identify_language(model).alias("it")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_viterbi_matches_exhaustive_search():
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(0).normal(0, 2, (lengths.sum(), 3))
    paths = viterbi(scores, lengths, 1.5)
    for start, stop in pairwise([0, *lengths.cumsum()]):
        path_scores = {
            path: scores[range(start, stop), path].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(paths[start:stop]) == max(path_scores, key=path_scores.get)


def test_splits_mixed_text_into_spans_but_ignores_single_foreign_word(spark, model):
    mixed_text = " ".join(
        [
            generate_language_text("north", 60),
            generate_language_text("south", 30),
            "12",
            generate_language_text("east", 10),
        ]
    )
    foreign_word_text = " ".join(
        [
            generate_language_text("north", 30),
            "lamicorazzo",
            generate_language_text("north", 30),
        ]
    )
    multi_span, single_span = predict_languages(
        spark, model, [mixed_text, foreign_word_text]
    )
    assert [span.lang for span in multi_span.spans] == ["north", "south", "east"]
    assert [span.stop for span in multi_span.spans] == pytest.approx(
        [60, 90, 101], abs=1
    )
    assert multi_span.lang == "north" and 0.5 < multi_span.score < 0.7
    assert (
        single_span.lang,
        list(map(tuple, single_span.spans)),
        single_span.score,
    ) == ("north", [(0, 61, "north")], pytest.approx(1))


def test_script_restricts_candidate_languages(spark, model):
    unseen_letters, unseen_script = predict_languages(spark, model, ["щыф", "漢字"])
    assert (unseen_letters.lang, unseen_letters.score) == ("east", 1)
    assert unseen_script.lang in SYLLABLES and unseen_script.score == 0


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [text for _, text in make_edge_case_rows()]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 <= prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, [])


def test_filter_keeps_requested_languages_with_all_columns(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_language_text("north", 20)),
            *[(None, generate_language_text("south", 20))] * 2,
            (3, None),
            (4, "漢字"),
        ],
    )
    assert rows(filter_by_language(docs_df, model), "doc_id") == [
        (None,),
        (None,),
        (1,),
    ]
    assert rows(filter_by_language(docs_df, model, ["north"])) == rows(
        docs_df.filter("doc_id = 1")
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    (prediction,) = predict_languages(
        spark, fit_language_model(documents(spark, [])), ["some words"]
    )
    assert tuple(prediction) == ("und", 0, [])
