"""Text statistics for quality filtering, computed lazily for a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from puddlecast.llm.batches import (
    Words,
    classify_code_points,
    to_code_points,
    extend_ngram_hashes,
    lengths_to_run_ids,
    find_run_offsets,
    to_utf8_bytes,
)

# Characters typical of markup, menus and spam.
SYMBOLS = b"#*$%&|<>"
_OTHER, _UPPER, _UNCAPITALISED, _DIGIT, _STOP = range(5)


class TextMeasures:
    """Statistics for a batch of texts. ``word_chars`` and the ``n_*`` attributes are arrays with one count per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def of(self, indices: np.ndarray) -> "TextMeasures":
        """Return the measures for the texts at ``indices``, reusing any cached counts."""
        subset = TextMeasures(self.texts.take(indices))
        vars(subset).update(
            {
                name: cached[indices]
                for name, cached in vars(self).items()
                if type(cached) is np.ndarray
            }
        )
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words, split on ASCII whitespace."""
        data, offsets = to_utf8_bytes(self.texts)
        is_boundary = np.concatenate([[True], _is_space(data)])
        is_word_byte = ~is_boundary[1:]
        is_boundary[offsets] = True
        return _count_per_text(is_word_byte & is_boundary[:-1], offsets)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points, excluding ASCII whitespace."""
        data, offsets = to_utf8_bytes(self.texts)
        return np.diff(offsets) - _count_per_text(
            _is_space(data) | (data & 0xC0 == 0x80), offsets
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        data, offsets = to_utf8_bytes(self.texts)
        return _count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
        )

    @property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines, split on line feeds."""
        return self._lines[:, 0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - self._lines[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a repeated word trigram, including its first occurrence."""
        words = self._words
        positions, trigram_hashes = words.windows(3)
        keys = extend_ngram_hashes(
            trigram_hashes, words.owners[positions].astype(np.uint64)
        )
        sorted_keys = np.sort(keys)
        is_repeated = pc.is_in(
            keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        )
        repeat_starts = positions[is_repeated.to_numpy(zero_copy_only=False)]
        is_covered = np.zeros(len(words.codes), bool)
        for offset in range(3):
            is_covered[repeat_starts + offset] = True
        return np.bincount(words.owners[is_covered], minlength=len(self.texts))

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return self._distinct(self._words.owners, self._words.codes)

    @property
    def n_letters(self) -> np.ndarray:
        return self._characters[:, _UPPER] + self._characters[:, _UNCAPITALISED]

    @property
    def n_capitals(self) -> np.ndarray:
        return self._characters[:, _UPPER]

    @property
    def n_digits(self) -> np.ndarray:
        return self._characters[:, _DIGIT]

    @property
    def n_stops(self) -> np.ndarray:
        """Number of full stops, question marks and exclamation marks."""
        return self._characters[:, _STOP]

    @cached_property
    def _words(self) -> Words:
        return Words(self.texts)

    @cached_property
    def _lines(self) -> np.ndarray:
        """Total and distinct counts of non-blank lines, with one row per text."""
        line_lists = pc.split_pattern(self.texts, "\n")
        lines = line_lists.flatten().dictionary_encode()
        codes = lines.indices.to_numpy()
        has_word = (
            pc.binary_length(pc.ascii_ltrim_whitespace(lines.dictionary)).to_numpy() > 0
        )[codes]
        text_indices = lengths_to_run_ids(line_lists.value_lengths().to_numpy())[
            has_word
        ]
        n_lines = np.bincount(text_indices, minlength=len(self.texts))
        return np.column_stack([n_lines, self._distinct(text_indices, codes[has_word])])

    @cached_property
    def _characters(self) -> np.ndarray:
        code_points, lengths = to_code_points(self.texts)
        classes_by_text = np.split(
            classify_code_points(code_points, _classify_character), np.cumsum(lengths)
        )[:-1]
        return np.array(
            [np.bincount(classes, minlength=_STOP + 1) for classes in classes_by_text]
        ).reshape(-1, _STOP + 1)

    def _distinct(self, text_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = np.sort(text_indices << 32 | codes)
        return np.bincount(
            keys[find_run_offsets(keys)[:-1]] >> 32, minlength=len(self.texts)
        )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data - 0x09) < 5)


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _UNCAPITALISED
    if character.isdigit():
        return _DIGIT
    return _STOP if character in ".?!" else _OTHER
