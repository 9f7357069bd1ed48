"""Pack documents into training sequences of near-equal length using Karmarkar-Karp multiway differencing."""

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    spark_partition_id,
    struct,
    xxhash64,
)

from puddlecast.llm.batches import (
    chunk_ranges_by_size,
    lengths_to_offsets,
    find_run_offsets,
    rebatch_by_text_bytes,
    prepare_texts_for_udf,
)
from puddlecast.llm.relations import get_shuffle_partitions
from puddlecast.llm.tokens import BroadcastTokenizer

SHARD_DOCUMENTS = 2048
# Approximate maximum number of sequences per pool, the group of documents that are packed together.
POOL_SEQUENCES = 512
_SHARD_STRIDE = 2**32
_GOLDEN_RATIO = (1 + 5**0.5) / 2
_PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, append ``end_id`` to each, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (within the sequence, contiguous) and ``ids`` (little-endian uint32). Sequence ids are not consecutive.

    Documents are split at multiples of ``capacity``, and split further only if a pool's padding fraction would
    otherwise exceed ``max_padding``. A null or empty text is encoded as just ``end_id``. Rows with duplicate or null
    ids are all packed. Empty input produces an empty result.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("The capacity must be positive, and the padding not negative")
    texts = prepare_texts_for_udf(docs)
    n_shards = docs.count() // SHARD_DOCUMENTS + 1
    # Salt the hash with the input partition id so that heavily duplicated rows still spread across shards.
    sharded = texts.withColumn(
        "shard", pmod(xxhash64("doc_id", spark_partition_id()), lit(n_shards))
    )
    n_tasks = min(n_shards, get_shuffle_partitions(docs))
    partitioned = sharded.repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
    partitioned = partitioned.sortWithinPartitions("shard", xxhash64("doc_id"), "text")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    return partitioned.mapInArrow(
        partial(_pack_shards, tokenizer, end_id, capacity, max_padding), _PIECE
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its piece ``lengths``, and its ``ids`` padded to ``capacity``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    ids = rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", col("pieces.length").alias("lengths"), ids.alias("ids")
    )


def partition_by_differencing(
    sizes: Sequence[int], n_windows: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into at most ``n_windows`` balanced windows, returned as ``(sum, items)`` in ascending order.

    Each item starts in its own partition, with all other windows empty. The two most imbalanced partitions are merged,
    pairing the largest window of one with the smallest of the other, until a single partition remains.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Empty windows are implicit. The largest windows on each side pair with those, so only the rest are combined.
        n_pairs = max(len(left) + len(right) - n_windows, 0)
        pairs = zip(left[:n_pairs], reversed(right[:n_pairs]), strict=True)
        merged = left[n_pairs:]
        for window in [
            *right[n_pairs:],
            *((a + b, a_items + b_items) for (a, a_items), (b, b_items) in pairs),
        ]:
            insort(merged, window)
        min_sum = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_sum - merged[-1][0], tiebreaker, merged))
    return heap[0][2] if heap else []


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[tuple[int, int, int]]]:
    """Pack documents of the given ``lengths`` into windows, each a list of ``(document, start, length)`` pieces.

    The window count starts at its lower bound and increases until no window exceeds ``capacity``. If that would
    require more than ``max_padding``, the longest pieces are split in two and the search restarts.
    """
    all_pieces = [
        (document, start, min(capacity, length - start))
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    full_windows, pieces = [[piece] for piece in all_pieces if piece[2] == capacity], [
        piece for piece in all_pieces if piece[2] < capacity
    ]
    min_windows = -(-sum(length for _, _, length in pieces) // capacity)
    max_windows = min_windows + max(
        int((min_windows + len(full_windows)) * max_padding), 1
    )
    while pieces:
        sizes = [length for _, _, length in pieces]
        for n_windows in range(min_windows, max_windows + 1, min_windows // 128 + 1):
            windows = partition_by_differencing(sizes, n_windows)
            if windows[-1][0] <= capacity:
                return full_windows + [
                    [pieces[item] for item in sorted(items)] for _, items in windows
                ]
        split_threshold = max(sizes) // 2
        pieces = [
            part
            for piece in pieces
            for part in (
                _split_piece(*piece) if piece[2] > split_threshold else [piece]
            )
        ]
    return full_windows


def _split_piece(document: int, start: int, length: int) -> list[tuple[int, int, int]]:
    """Split a piece in two. The split point varies by piece because mixed sizes pack better than uniform ones."""
    head_length = 1 + int((document + start + 1) * _GOLDEN_RATIO % 1 * (length - 1))
    return [
        (document, start, head_length),
        (document, start + head_length, length - head_length),
    ]


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise(find_run_offsets(shards)):
            yield int(shards[start]), batch[start:stop]


def _pack_shards(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    max_padding: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, slices in groupby(_split_batches_by_shard(batches), itemgetter(0)):
        sequence_ids = count(shard * _SHARD_STRIDE)
        for batch in rebatch_by_text_bytes(part for _, part in slices):
            ids, lengths = tokenizer.encoder().encode(batch["text"], end_id)
            n_pools = -(-len(ids) // (POOL_SEQUENCES * capacity))
            rows = []
            for pool_start, pool_stop in chunk_ranges_by_size(
                lengths, -(-len(ids) // n_pools)
            ):
                for window in plan_windows(
                    lengths[pool_start:pool_stop].tolist(), capacity, max_padding
                ):
                    sequence_id, offset = next(sequence_ids), 0
                    for document, start, length in window:
                        rows.append(
                            (pool_start + document, start, length, sequence_id, offset)
                        )
                        offset += length
            yield _build_pieces_batch(batch["doc_id"], ids, lengths, np.array(rows))


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, rows: np.ndarray
) -> pa.RecordBatch:
    documents, starts, lengths, sequence_ids, offsets = rows.T
    positions = lengths_to_offsets(doc_tokens)[documents] + starts
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(documents),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[documents],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": [
                ids[pos : pos + length].tobytes()
                for pos, length in zip(positions, lengths, strict=True)
            ],
        }
    )
