"""Language-model scoring with stupid backoff (Brants et al., 2007), as a join against hash-partitioned count tables.

A word scores ``count(context + word) / count(context)`` for its longest known context, multiplied by ``backoff`` for
every word dropped from the context. The count table grows with the corpus, so no task ever holds all of it:

1. Documents are hashed into blocks. Each block is exploded into n-grams, which are counted and partitioned by hash.
2. Each hash partition sums the counts from all blocks to build its shard of the count table, and joins that shard to
   each block's n-grams.
3. The totals are shuffled back to their blocks, where word scores are summed per document.

Each block emits an n-gram only once, however frequent it is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from puddlecast.llm.batches import (
    Words,
    extend_ngram_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_run_offsets,
    text_or_empty,
)
from puddlecast.llm.count_table import REQUESTS_SCHEMA, CountTable, totals
from puddlecast.llm.relations import group_round_robin

# Hashes of the begin and end markers added around every text.
_BEGIN = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double"


def compute_backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 3 * 2**20,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for each row of ``docs(doc_id, text)``.

    Counts come from the ``text`` column of ``training_docs`` or, if omitted, from all *other* rows of ``docs``
    (leave-one-out), because a text that counted itself would never back off. Words are split on ASCII whitespace with
    A-Z lowercased. The score is summed over the words and an end marker. Unigrams use add-one smoothing so that unknown
    words have a nonzero probability. ``block_bytes`` and ``max_fan_out`` affect only performance, not the result.

    A null or empty text is scored on its end marker alone. Texts are never truncated. Rows with duplicate or null ids
    are treated as separate documents, so duplicates contribute to each other's counts. An empty ``docs`` gives an
    empty result, and with an empty ``training_docs`` every word is unknown.
    """
    if order < 1 or not 0 < backoff <= 1 or max_fan_out < 2:
        raise ValueError(
            "The order must be at least 1, the backoff above 0 and at most 1, and the fan-out at least 2"
        )
    doc_blocks, n_doc_blocks = _group_into_blocks(
        docs.select(col("doc_id").cast("bigint"), "text"), block_bytes, 0
    )
    train_blocks, n_train_blocks = (
        (None, 0)
        if training_docs is None
        else _group_into_blocks(training_docs.select("text"), block_bytes, n_doc_blocks)
    )
    table = CountTable.for_blocks(n_doc_blocks + n_train_blocks, max_fan_out)
    model = _BackoffModel(order, backoff, table, leave_out=training_docs is None)

    ngrams = doc_blocks.applyInArrow(
        lambda block: model.explode(block, counts=model.leave_out), REQUESTS_SCHEMA
    )
    if train_blocks is not None:
        ngrams = ngrams.union(
            train_blocks.applyInArrow(
                lambda block: model.explode(block, counts=True), REQUESTS_SCHEMA
            )
        )
    replies_by_block = group_round_robin(
        table.replies(ngrams).filter(col("sender") < n_doc_blocks), "sender"
    )
    scores = doc_blocks.cogroup(replies_by_block).applyInArrow(
        lambda block, replies: model.score(block, replies), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -col("log10_score") / (col("n_words") + 1))
    )


def _group_into_blocks(
    docs: DataFrame, block_bytes: int, first_block: int
) -> tuple[GroupedData, int]:
    """Group the rows into blocks of about ``block_bytes``. Return the grouped data and the number of blocks."""
    texts = docs.withColumn("text", text_or_empty())
    n_blocks = (
        texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    ) // block_bytes + 1
    # Salt the hash with the source partition id so that heavily duplicated rows are still spread across blocks.
    block_id = first_block + pmod(
        xxhash64(*texts.columns, spark_partition_id()), lit(n_blocks)
    )
    return (
        group_round_robin(texts.withColumn("block", block_id.cast("int")), "block"),
        n_blocks,
    )


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    table: CountTable
    leave_out: bool

    def explode(self, block: pa.Table, counts: bool) -> pa.Table:
        """Build lookup requests for the block's distinct n-grams, contributing its own counts if ``counts`` is true."""
        keys = np.concatenate(
            [keys for _, keys in self._ngrams(*_hash_words_with_boundaries(block))]
        )
        keys.sort()
        run_offsets = find_run_offsets(keys)
        return self.table.requests(
            block["block"][0].as_py(),
            keys[run_offsets[:-1]],
            np.diff(run_offsets) * counts,
        )

    def score(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        hashes, lengths = _hash_words_with_boundaries(block)
        doc_indices = lengths_to_run_ids(lengths)
        scores = np.zeros(len(hashes))
        context_counts = None
        for n, counts in enumerate(self._counts(hashes, lengths, totals(replies))):
            if n == 1:
                scores = np.log10((counts + 1) / (np.maximum(context_counts, 0) + 2))
            elif n > 1:
                scores[counts == 0] += math.log10(self.backoff)
                known = np.flatnonzero(counts > 0)
                scores[known] = np.log10(
                    counts[known] / np.maximum(context_counts[known - 1], counts[known])
                )
            context_counts = counts
        scores[lengths_to_offsets(lengths)[:-1]] = 0
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": lengths - 2,
                "log10_score": np.bincount(doc_indices, scores),
            }
        )

    def _ngrams(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and keys of the n-grams, for each n from 0 to the order.

        The single 0-gram ends at every scored position, so its count is the corpus size.
        """
        position_in_doc = np.arange(len(hashes)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        ngram_hashes = np.zeros_like(hashes)
        for n in range(self.order + 1):
            end_positions = np.flatnonzero(position_in_doc >= (n - 1 if n else 1))
            yield end_positions, self.table.keys(ngram_hashes[end_positions])
            ngram_hashes = extend_ngram_hashes(np.roll(ngram_hashes, 1), hashes)

    def _counts(
        self, hashes: np.ndarray, lengths: np.ndarray, key_totals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each n, the count of the n-gram ending at each position, or -1 where there is none.

        ``key_totals`` holds one count for each of the block's distinct keys, in sorted key order.
        """
        end_positions, keys = zip(*self._ngrams(hashes, lengths), strict=True)
        keys = np.concatenate(keys)
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        counts = np.repeat(key_totals, np.diff(find_run_offsets(keys)))
        if self.leave_out:
            in_doc_counts = np.diff(
                find_run_offsets(
                    keys,
                    lengths_to_run_ids(lengths).astype(np.int32)[
                        np.concatenate(end_positions)
                    ][sort_indices],
                )
            )
            counts -= np.repeat(in_doc_counts, in_doc_counts)
        keys[sort_indices] = counts
        for positions, ngram_counts in zip(
            end_positions,
            np.split(keys, lengths_to_offsets(list(map(len, end_positions)))[1:-1]),
            strict=True,
        ):
            counts_by_position = np.full(len(hashes), -1)
            counts_by_position[positions] = ngram_counts
            yield counts_by_position


def _hash_words_with_boundaries(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's word hashes with begin and end markers around each text, and each text's resulting length."""
    words = Words(pc.ascii_lower(block["text"].combine_chunks()))
    lengths = words.counts + 2
    hashes = np.full(lengths.sum(), _END, np.uint64)
    hashes[lengths_to_offsets(lengths)[:-1]] = _BEGIN
    hashes[np.arange(len(words.codes)) + 2 * words.owners + 1] = words.hashes
    return hashes, lengths
