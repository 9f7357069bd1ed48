"""Random-access storage for a tokenised corpus, with each shard compressed using Re-Pair::

    <path>/shards/part-*.parquet   one row per shard: documents, grammar rules, expansion lengths and sequence
    <path>/index/part-*.parquet    one row per shard: doc_id range and token offset range within the corpus

Files, shards and documents are all sorted by ascending ``doc_id``. The index is written last, so a store without one
is incomplete and cannot be read.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from puddlecast.llm.batches import (
    chunk_ranges_by_size,
    lengths_to_offsets,
    rebatch_by_text_bytes,
    prepare_texts_for_udf,
)
from puddlecast.llm.grammar import Grammar, compress
from puddlecast.llm.relations import broadcast_if_small, get_shuffle_partitions
from puddlecast.llm.tokens import BroadcastTokenizer
from puddlecast.operators.running_totals import with_running_totals

_SHARD_SCHEMA = (
    "doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, "
    "alphabet binary, rules binary, lengths binary, marks binary, sequence binary"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**20,
) -> None:
    """Tokenise ``docs(doc_id, text)``, append ``end_id`` to each, and write the ids to ``path``, which must not exist.

    A null or empty text is stored as just ``end_id``. Documents are never split, and a shard holds at most about
    ``shard_tokens`` tokens unless a single document is longer. No rows are dropped: null ``doc_id`` values sort first,
    and duplicate ones are ordered by text hash. An empty input produces an empty store.
    """
    spark = docs.sparkSession
    texts = prepare_texts_for_udf(docs)
    sort_keys = [col("doc_id"), xxhash64("text")]
    # Break ties on the source partition id so that large numbers of identical rows are still spread across tasks.
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys, "origin"
    )
    encode = partial(
        _compress_shards,
        BroadcastTokenizer(spark, tokenizer_path),
        end_id,
        shard_tokens,
    )
    shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode, _SHARD_SCHEMA
    )
    writer = shards.withColumn("shard", monotonically_increasing_id()).write
    # Rows are large, so check the row group size after every row.
    writer.options(
        **{"parquet.block.size": 8 * 2**20, "parquet.page.size.row.check.min": 1}
    ).parquet(f"{path}/shards")

    doc_id_bounds = array_min("doc_ids").alias("first_doc_id"), array_max(
        "doc_ids"
    ).alias("last_doc_id")
    shard_stats = _read_shards(spark, path).select("shard", *doc_id_bounds, "n_tokens")
    with_running_totals(
        shard_stats, ["shard"], {"start": col("n_tokens")}
    ).write.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    shard_offsets = spark.read.parquet(f"{path}/index").select("shard", "start")
    return (
        _read_shards(spark, path)
        .join(broadcast_if_small(shard_offsets), "shard")
        .mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus offsets ``[start, stop)``, as one ``(start, ids)`` row per overlapping shard.

    Other shards are pruned, and within a shard only the grammar rules that overlap the range are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = Grammar.from_bytes(shard).decode(local_start, local_stop)
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
            )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shard_offsets = (
        spark.read.parquet(f"{path}/index").filter(overlaps).select("shard", "start")
    )
    min_shard, max_shard = shard_offsets.agg(F.min("shard"), F.max("shard")).first()
    shards = _read_shards(spark, path).filter(
        col("shard").between(min_shard, max_shard)
    )
    return shards.join(broadcast_if_small(shard_offsets), "shard").mapInArrow(
        decode, "start bigint, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"shard bigint, {_SHARD_SCHEMA}").parquet(f"{path}/shards")


def _compress_shards(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        ids, token_counts = tokenizer.encoder().encode(batch["text"], end_id)
        offsets = lengths_to_offsets(token_counts)
        n_shards = -(-len(ids) // shard_tokens)
        for start, stop in chunk_ranges_by_size(token_counts, -(-len(ids) // n_shards)):
            token_ids = ids[offsets[start] : offsets[stop]]
            shard = {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, stop - start], batch["doc_id"][start:stop]
                ),
                "doc_tokens": [token_counts[start:stop]],
                "n_tokens": [len(token_ids)],
            }
            yield pa.record_batch(
                shard
                | {
                    name: [value]
                    for name, value in compress(token_ids).to_bytes().items()
                }
            )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        ids = Grammar.from_bytes(shard).decode(0, shard["n_tokens"])
        offsets = lengths_to_offsets(shard["doc_tokens"])
        buffers = [
            None,
            pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": shard["doc_tokens"],
                "ids": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
            }
        )
