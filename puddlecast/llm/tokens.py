"""Tokenisation using a ``tokenizers`` file, with a per-worker cache to avoid re-encoding repeated words."""

import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from puddlecast.llm.batches import to_bytes_array, hash_texts, to_utf8_bytes

# The tokenizer file is broadcast, and every Python worker holds a copy.
MAX_TOKENIZER_BYTES = 64 * 2**20
_CACHE_BYTES = 48 * 2**20
_CACHE_SLOTS = 2**23
# Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530

_STOPS = b".,;:!?#$%&*"
# Probe text covering every type of word boundary. If splitting it changes its token ids, texts are encoded whole.
_TRIAL = "It's a test.\nOne, two;  three:\n\n four!? \tfive... café à 9 a#b c$d e%f g&h i*j x.com (y). \n z"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class BroadcastTokenizer:
    """A tokenizer definition that is read once on the driver and broadcast, so executors do not need the file."""

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encoder(self) -> "Encoder":
        """Return this worker's encoder. It is stored on the broadcast value so its cache is reused across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


class Encoder:
    """A caching encoder that matches the tokenizer's whole-text output. Special tokens are not added or recognised.

    Word-level tokenizers never merge across word boundaries, so texts are split into words and each word's token ids
    are cached. This is many times faster than encoding every text from scratch.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_letter_mapping(self._tokenizer)
        self._is_plain = re.compile(
            f" ?[{''.join(map(chr, self._spelling)).strip()}]+"
        ).fullmatch
        self._forget()
        only_special = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._by_words = only_special and self._encode_by_words(pa.array([_TRIAL]))[
            0
        ].tolist() == self._ids_of(_TRIAL)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, appending ``end_id`` to each text if given."""
        ids, offsets = (
            self._encode_by_words(texts)
            if self._by_words
            else _collect_token_ids(self._ids_of, texts)
        )
        if end_id is None:
            return ids, np.diff(offsets)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_bytes(texts)
        is_boundary = _mark_word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding cache misses. Hashes can collide, so a hit must also match the word."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        slots = hash_texts(words) % _CACHE_SLOTS
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        ids, offsets = _collect_token_ids(self._ids_of_word, new_words)
        self._places[slots[is_miss]] = cache_indices[is_miss] = len(
            self._words
        ) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(offsets, ids)]
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([b""], pa.large_binary()), pa.array(
            [[]], pa.large_list(pa.uint32())
        )
        self._places = np.zeros(_CACHE_SLOTS, np.int32)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode one word. Alphabetic words need no pre-tokenisation and go directly to the tokenizer's model."""
        if self._is_plain(word):
            return [
                token.id
                for token in self._tokenizer.model.tokenize(
                    word.translate(self._spelling)
                )
            ]
        return self._ids_of(word)


def _collect_token_ids(
    encode_fn: Callable[[str], list[int]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), array("q", [0])
    for text_bytes in to_bytes_array(texts):
        ids.fromlist(encode_fn(text_bytes.decode(errors="replace")))
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that never splits a word, to its normalised and pre-tokenised form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    mapping = {ord(" "): "".join(pre_tokenize(" a")).removesuffix("a"), ord("a"): "a"}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
        if len(words := pre_tokenize(f"a{letter}a")) == 1:
            mapping[ord(letter)] = words[0][1:-1]
    return mapping


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets between a visible character and whitespace, or a letter and punctuation."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes - 0x21) < 0x5E
    # Two-byte characters from U+00C0 upwards are never whitespace.
    is_visible[1:] |= (data[:-2] - 0xC3) < 0x1D
    is_letter = ((prev_bytes | 0x20) - 0x61) < 26
    is_punctuation = np.isin(np.arange(256), list(_STOPS))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible & ((next_bytes == 0x20) | (next_bytes == 0x0A))
        | is_letter & is_punctuation[next_bytes]
    )
    return is_boundary
