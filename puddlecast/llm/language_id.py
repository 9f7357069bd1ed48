"""Language identification with per-language span detection for mixed-language text.

Each word's script narrows down the candidate languages, which then score the word by its character n-grams (naive
Bayes). Viterbi decoding finds the best label sequence with a penalty for each language switch, so a single
foreign-looking word does not start a new span but a foreign sentence does.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from puddlecast.llm.batches import (
    Words,
    classify_code_points,
    to_code_points,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_run_offsets,
    apply_text_udf,
    rebatch_by_text_bytes,
)
from puddlecast.llm.relations import uniform

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 256 kB per language.
MAX_LANGUAGES = 256
_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 4
# A language is a candidate for a script only if more than this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
# Per-word penalties in nats: the cap on the n-gram penalty, and the penalty for a script mismatch.
_MOST_EVIDENCE, _WRONG_SCRIPT = 6.0, 1000.0
_MAX_SCORE_CELLS = 2**23

# (first code point, script) for each Unicode range whose letters belong to one script.
_SCRIPT_RANGES = [
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD800, "Han"),
    (0xFB00, "Other"),
    (0x20000, "Han"),
]
_SCRIPTS = list(dict.fromkeys(script for _, script in _SCRIPT_RANGES))

_LANGUAGE_RESULT_SCHEMA = "struct<lang string, score double, spans array<struct<start bigint, stop bigint, lang string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram hash bucket and a mask of the scripts used, each with one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray


def fit_language_model(docs: DataFrame, docs_per_language: int = 5000) -> LanguageModel:
    """Fit a model on ``docs(text, lang)``, downsampling each language by hash to about ``docs_per_language`` texts.

    Duplicate texts count once. Rows with a null in either column or the label ``und`` are ignored. If no rows remain,
    the model has no languages.
    """
    labelled = docs.select("text", "lang").filter(
        col("text").isNotNull() & (col("lang") != UNDETERMINED)
    )
    distinct_count = count_distinct(xxhash64("text"))
    doc_counts = dict(
        labelled.groupBy("lang").agg(distinct_count).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    counts = np.zeros((2**_HASH_BITS + len(_SCRIPTS), len(languages)))
    if languages:
        indexed = labelled.select(
            "text", (array_position(lit(languages), col("lang")) - 1).alias("language")
        )
        sample_rate = lit([docs_per_language / doc_counts[name] for name in languages])[
            col("language")
        ]
        sample = indexed.filter(uniform("text") < sample_rate).distinct()
        partial_counts = sample.mapInArrow(
            _count_features, "language bigint, feature bigint, n double"
        )
        totals = (
            partial_counts.groupBy("language", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "n"
        ].to_numpy()
    ngram_counts, script_counts = np.split(counts, [2**_HASH_BITS])
    # Smooth all languages by the same constant, so unseen n-grams do not favour the one with the least training data.
    probs = (
        ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1) + 0.05 / 2**_HASH_BITS
    )
    return LanguageModel(
        languages,
        np.log(probs).astype(np.float32),
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_language(
    model: LanguageModel, text: Column | str = "text", switch_penalty: float = 12.0
) -> Column:
    """Return a struct column with each text's ``lang``, a ``score`` from 0 to 1, and ``spans`` ``(start, stop, lang)``.

    ``lang`` is the language assigned to the most letters, with ties broken alphabetically. ``score`` is the fraction
    of letters assigned to it, weighted by the confidence of their spans. Span bounds are word offsets (splitting on
    ASCII whitespace), and the spans cover every word. Letters in a script that no language in the model uses inherit
    a neighbouring label and contribute 0 to the score.

    The result is ``und`` with score 0 and no spans if the text is null, the text has no letters, or the model has no
    languages. Texts are never truncated, and each row is labelled independently.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            _LANGUAGE_RESULT_SCHEMA
        )
    broadcast_model = SparkSession.active().sparkContext.broadcast(vars(model))
    identify = partial(_identify_batch, switch_penalty)
    batch_limit = _MAX_SCORE_CELLS // max(len(model.languages), 2)
    return apply_text_udf(
        lambda texts: identify(LanguageModel(**broadcast_model.value), texts),
        _LANGUAGE_RESULT_SCHEMA,
        text,
        batch_limit,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose ``text`` is in ``languages`` (default: all in the model) with a score of at least ``min_score``."""

    def is_match(prediction: Column) -> Column:
        return prediction["lang"].isin(
            model.languages if languages is None else languages
        ) & (prediction["score"] >= min_score)

    return docs.filter(is_match(identify_language(model)))


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best-path state for each row of ``scores``, which holds concatenated sequences of given ``lengths``.

    Sequences are sorted longest first and decoded together, so each time step is vectorised over the whole batch.
    """
    by_length = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(by_length)
    rank[by_length] = np.arange(len(lengths))
    steps = np.arange(len(scores)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    step_offsets = lengths_to_offsets(np.bincount(steps))
    positions = step_offsets[steps] + np.repeat(rank, lengths)
    # Score of the best path into each state, relative to the best path overall.
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, positions] = scores.T
    bounds = list(pairwise(step_offsets.tolist()))
    prev_scores = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, stop in bounds:
        step_scores = path_scores[:, start:stop]
        step_scores += np.maximum(prev_scores[:, : stop - start], -switch_penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores
    states = path_scores.argmax(axis=0)
    keeps_state = path_scores >= -switch_penalty
    indices = np.arange(len(scores))
    for (start, _), (next_start, next_stop) in reversed(list(pairwise(bounds))):
        next_states = states[next_start:next_stop]
        current = slice(start, start + next_stop - next_start)
        np.copyto(
            states[current],
            next_states,
            where=keeps_state[next_states, indices[current]],
        )
    return states[positions]


class _Spellings(NamedTuple):
    """Letter count, script and lowercase code points of each distinct word.

    In ``points``, 0 marks a word boundary or a run of non-letters. ``owners`` maps each code point to its word index.
    """

    n_letters: np.ndarray
    scripts: np.ndarray
    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spellings":
        code_points, lengths = to_code_points(
            pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
        )
        code_points = classify_code_points(
            code_points, _to_lowercase_code_point, np.uint32
        )
        word_indices = lengths_to_run_ids(lengths)
        keep_mask = code_points > 0
        keep_mask[find_run_offsets(code_points, word_indices)[:-1]] = True
        code_points = code_points[keep_mask]
        word_indices = word_indices[keep_mask]
        letter_positions = np.flatnonzero(code_points)
        n_letters = np.bincount(word_indices[letter_positions], minlength=len(lengths))
        # Use the script of the middle letter as the script of the word.
        scripts = np.zeros(len(lengths), np.uint8)
        middle_positions = letter_positions[
            (lengths_to_offsets(n_letters)[:-1] + n_letters // 2)[n_letters > 0]
        ]
        scripts[n_letters > 0] = classify_code_points(
            code_points[middle_positions], _get_script_index
        )
        return cls(n_letters, scripts, code_points, word_indices)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and hash bucket of every n-gram, as one pair of arrays per n-gram length."""
        hashes = np.zeros_like(self.points)
        for n in range(1, _MAX_NGRAM_LENGTH + 1):
            last_chars = self.points[n - 1 :]
            hashes = (
                hashes[: len(last_chars)]
                ^ (hashes[: len(last_chars)] >> 15)
                ^ (last_chars + 1)
            ) * 0x9E3779B1
            within_word = (
                self.owners[: len(last_chars)] == self.owners[n - 1 :]
                if n > 1
                else last_chars > 0
            )
            yield self.owners[: len(last_chars)][within_word], hashes[within_word] >> (
                32 - _HASH_BITS
            )


def _to_lowercase_code_point(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _get_script_index(letter: str) -> int:
    return _SCRIPTS.index(
        _SCRIPT_RANGES[
            bisect_right(_SCRIPT_RANGES, ord(letter), key=lambda row: row[0]) - 1
        ][1]
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            words = Words(batch["text"].filter(languages == language))
            spellings, word_counts = _Spellings.of(words.vocabulary), np.bincount(
                words.codes, minlength=len(words.vocabulary)
            )
            ngram_counts = sum(
                np.bincount(buckets, word_counts[word_indices], 2**_HASH_BITS)
                for word_indices, buckets in spellings.grams()
            )
            script_counts = np.bincount(
                spellings.scripts,
                word_counts * (spellings.n_letters > 0),
                len(_SCRIPTS),
            )
            counts = np.concatenate([ngram_counts, script_counts]).astype(float)
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(feature_ids), language),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _score_words(
    model: LanguageModel, spellings: _Spellings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's language scores relative to the best, and a mask of words with any candidate."""
    scores = np.zeros((len(spellings.scripts), len(model.languages)), np.float32)
    for word_indices, buckets in spellings.grams():
        for language, log_probs in enumerate(model.log_probabilities.T):
            scores[:, language] += np.bincount(
                word_indices, log_probs[buckets], len(scores)
            )
    candidates = model.written_in[spellings.scripts]
    has_candidate = candidates.any(axis=1) & (spellings.n_letters > 0)
    # Correct for overlap: each letter appears in several n-grams, which naive Bayes treats as independent evidence.
    scores /= _MAX_NGRAM_LENGTH
    scores -= scores.max(
        axis=1, keepdims=True, where=candidates, initial=scores.min(initial=0)
    )
    scores = np.where(candidates, np.maximum(scores, -_MOST_EVIDENCE), -_WRONG_SCRIPT)
    return scores * has_candidate[:, None], has_candidate


def _identify_batch(
    switch_penalty: float, model: LanguageModel, texts: pa.Array
) -> pa.Array:
    words = Words(texts)
    n_languages = len(model.languages)
    spellings = _Spellings.of(words.vocabulary)
    word_scores, has_candidate = _score_words(model, spellings)
    scores = word_scores[words.codes]
    letter_counts = spellings.n_letters[words.codes]
    states = viterbi(scores, words.counts, switch_penalty)

    span_offsets = find_run_offsets(words.owners, states)
    starts = span_offsets[:-1]
    span_text = words.owners[starts]
    span_state = states[starts]
    span_scores = np.add.reduceat(scores, starts).astype(float)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(starts)), span_state] / odds.sum(axis=1)

    def sum_by_language(span_values: np.ndarray) -> np.ndarray:
        flat_indices = span_text * n_languages + span_state
        return np.bincount(flat_indices, span_values, len(texts) * n_languages).reshape(
            -1, n_languages
        )

    letters_by_language = sum_by_language(np.add.reduceat(letter_counts, starts))
    weighted_letters = sum_by_language(
        np.add.reduceat(letter_counts * has_candidate[words.codes], starts) * confidence
    )
    best_language = letters_by_language.argmax(axis=1)
    n_letters = letters_by_language.sum(axis=1)
    score = weighted_letters[np.arange(len(texts)), best_language] / np.maximum(
        n_letters, 1
    )

    names = pa.array([*model.languages, UNDETERMINED])
    first_word = lengths_to_offsets(words.counts)[span_text]
    fields = [
        starts - first_word,
        span_offsets[1:] - first_word,
        names.take(span_state),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"]).filter(
        n_letters[span_text] > 0
    )
    n_spans = np.bincount(span_text, minlength=len(texts)) * (n_letters > 0)
    lang = names.take(np.where(n_letters > 0, best_language, n_languages))
    fields = [lang, score, pa.ListArray.from_arrays(lengths_to_offsets(n_spans), spans)]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])
