"""Arrow and NumPy helpers for vectorised processing of texts and words in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 * 2**20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def prepare_texts_for_udf(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, and limit the size of the Arrow batches sent to Python workers."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches, unless the session already configures a limit.

    By default a batch is 10,000 documents, and both the executor and its worker hold several off-heap copies of it.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``columns`` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total size, excluding the last item, is below ``target_size``."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each, keeping texts whole. ``text`` must not be null."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[start:stop]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to about ``target_bytes`` of text at a time. Nulls are passed as empty strings."""
    limit_arrow_batch_bytes(SparkSession.active())

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        ranges = chunk_ranges_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in ranges])

    return text_udf(text_or_empty(text))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of the texts within them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and each text's length. Invalid UTF-8 decodes to U+FFFD."""
    decoded = [raw.decode(errors="replace") for raw in to_bytes_array(texts)]
    lengths = np.fromiter(map(len, decoded), np.int64, len(decoded))
    return np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"), lengths


def to_bytes_array(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is deterministic across tasks."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_bytes_array(texts)), np.uint64, len(texts)
    )


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Return the class of each code point, calling ``classify`` once per distinct character."""
    distinct_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    lookup_table = np.zeros(distinct_points.max(initial=0) + 1, dtype)
    lookup_table[distinct_points] = [classify(chr(point)) for point in distinct_points]
    return lookup_table[code_points]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hashes of the n-grams after appending one word to each."""
    return splitmix64(ngram_hashes * 0x9E3779B97F4A7C15 + word_hashes)


class Words:
    """The dictionary-encoded words of a batch of texts, in order. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        split_texts = pc.ascii_split_whitespace(texts)
        encoded = split_texts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = codes[is_word]
        self.owners: np.ndarray = lengths_to_run_ids(
            split_texts.value_lengths().to_numpy()
        )[is_word]
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every n-gram of ``width`` words that lies within a single text."""
        n_windows = max(len(self.codes) - width + 1, 0)
        hashes = self.hashes[:n_windows]
        for offset in range(1, width):
            hashes = extend_ngram_hashes(
                hashes, self.hashes[offset : offset + n_windows]
            )
        positions = np.flatnonzero(self.owners[:n_windows] == self.owners[width - 1 :])
        return positions, hashes[positions]
