"""Interleave sources so that any contiguous range of the output approximates the target weights. Uses no Python UDFs.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. Each slot in the training order gets a point from the low-discrepancy van der Corput sequence
and is assigned to the source whose cumulative weight range contains that point. A source's n-th slot is then joined
to its n-th block. Ranges are measured in whole blocks, so every source gets exactly as many slots as it needs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    reverse,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from puddlecast.llm.batches import WORD_PATTERN, text_or_empty
from puddlecast.llm.relations import (
    lookup_join,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from puddlecast.operators.running_totals import with_running_totals
from puddlecast.session import materialise

_CELL_POINTS = 1024


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Sizes are word counts, split on ASCII whitespace."""

    documents: DataFrame
    """``row_id``, ``doc_id``, ``text_hash``, ``source_key`` and ``size`` of every input row."""
    sources: DataFrame
    """``source_key``, ``source``, ``source_size``, ``weight`` and ``target`` of every source."""
    schedule: DataFrame
    """Segments of ``length`` words from word ``start`` of ``row_id``. Sort by ``slot`` and ``offset`` to read the mix."""

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, words ``taken``, and its source's ``source_size`` and ``target``."""
        sources = self.sources.select("source_key", "source_size", "target")
        doc_usage = lookup_join(self._with_taken(), sources, "source_key")
        return doc_usage.select("doc_id", "size", "source_size", "target", "taken")

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Return each full row of the input ``docs`` once per epoch in which the mix uses at least half of it.

        Rows with the same id, text and source are treated as duplicates. One of them is chosen deterministically and
        emitted for their combined repeat count.
        """
        repeat_count = (
            F.sum(F.round(try_divide("taken", "size"))).cast("int").alias("times")
        )
        repeats = (
            self._with_taken()
            .groupBy(_to_join_key("doc_id", "text_hash", "source_key"))
            .agg(repeat_count)
        )
        unique_rows = deduplicate_by_key(
            docs.select(_to_join_key(*_identity_columns()), struct("*").alias("row")),
            "key",
        )
        selected = unique_rows.join(repeats.filter(col("times") > 0), "key")
        return selected.select("row", explode(sequence(lit(1), "times"))).select(
            "row.*"
        )

    def _with_taken(self) -> DataFrame:
        words_used = self.schedule.groupBy("row_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(words_used, "row_id", "left").fillna({"taken": 0})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    scale: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs(doc_id, text, source)`` with ``scale`` times the input word count.

    ``weights`` is either a ``(source, weight)`` table or a list assigned round-robin to the sources in code point
    order, nulls last. Words are allocated in proportion to weight. Each source is capped at ``max_epochs`` times its
    size, and the excess is redistributed to the others. Each source contributes its target, rounded to the nearest
    word. The plan is deterministic for a given input.

    A null source is treated as a separate source. Sources without a positive weight and null or empty texts contribute
    nothing. Long texts span multiple blocks. Rows with duplicate or null ids are treated as ordinary documents. Empty
    input produces an empty mix.
    """
    if scale < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The scale must not be negative, and epochs and block words must be at least 1"
        )
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row_id"),
        *_identity_columns(),
        "source",
        size
    )
    doc_sizes = materialise(doc_sizes, "sizes")
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialise(
        _with_targets(_with_weights(source_sizes, weights), scale, max_epochs),
        "targets",
    )

    documents = doc_sizes.drop("source")
    quotas = sources.select(
        "source_key", "source_size", F.round("target").cast("bigint").alias("quota")
    )
    quotas = quotas.filter(col("quota") > 0)
    schedule = _split_into_blocks(documents, quotas, block_words, seed).join(
        _assign_block_slots(quotas, block_words), ["source_key", "block"]
    )
    return MixPlan(
        documents,
        sources,
        schedule.select(
            "slot", "offset", "row_id", "doc_id", "epoch", "start", "length"
        ),
    )


def _identity_columns() -> list[Column]:
    """Return fixed-width columns that identify a row, hashing the text and source name to bound their size."""
    source_key = coalesce(md5(col("source").cast("string")), lit(""))
    return [
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
        source_key.alias("source_key"),
    ]


def _to_join_key(*key_columns: Column | str) -> Column:
    """Build a single non-null string key, so that deduplication and the join share one shuffle."""
    return concat_ws(":", *key_columns).alias("key")


def _with_weights(
    source_sizes: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(col("source").alias("weighed")).agg(
            F.max("weight").alias("weight")
        )
        weighted = source_sizes.join(
            source_weights, col("source").eqNullSafe(col("weighed")), "left"
        )
    else:
        ranked = with_running_totals(
            source_sizes, [asc_nulls_last("source")], {"rank": lit(1)}
        )
        weighted = ranked.withColumn(
            "weight", lit(list(map(float, weights)))[col("rank") % len(weights)]
        )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    return weighted.select(*source_sizes.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Add ``target = min(cap, level * weight)``, solving for the level that gives the requested total (water-filling).

    Sources reach their caps in order of ``cap / weight``. Each source yields a candidate level by assuming that only
    the preceding sources are capped. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    cap = col("source_size") * max_epochs * (col("weight") > 0).cast("int")
    weight = col("weight")
    order = [try_divide(cap, weight), "source_key"]
    ranked = with_running_totals(
        sources, order, {"capped_words": cap, "capped_weight": weight}
    )
    total_words, total_weight = ranked.agg(F.sum("source_size"), F.sum(weight)).first()
    candidate_level = try_divide(
        lit(total_words) * scale - col("capped_words"),
        total_weight - col("capped_weight"),
    )
    level = ranked.filter(weight > 0).agg(F.max(candidate_level)).first()[0] or 0.0
    return ranked.select(*sources.columns, least(cap, weight * level).alias("target"))


def _assign_block_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` in the training order to every ``block`` of each source.

    The first 2^m van der Corput points, scaled by 2^m, are the slot numbers with their m bits reversed. Points beyond
    the last source's range are unassigned, so slot numbers may have gaps.
    """
    block_counts = quotas.select(
        "source_key", ceil(col("quota") / block_words).alias("n_blocks")
    )
    n_bits = max(
        ((block_counts.agg(F.sum("n_blocks")).first()[0] or 1) - 1).bit_length(), 1
    )
    ranges = with_running_totals(block_counts, ["source_key"], {"low": col("n_blocks")})
    ranges = ranges.withColumn("high", col("low") + col("n_blocks") - 1)
    point = conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("bigint")
    slots = (
        quotas.sparkSession.range(0, 2**n_bits, 1, get_shuffle_partitions(quotas))
        .toDF("slot")
        .withColumn("point", point)
    )

    def to_bin(column_name: str) -> Column:
        return floor(col(column_name) / _CELL_POINTS)

    # Split the ranges into fixed-size bins to turn the range join into an equi-join without key skew.
    binned_ranges = ranges.withColumn(
        "cell", explode(sequence(to_bin("low"), to_bin("high")))
    )
    assigned = slots.withColumn("cell", to_bin("point")).join(binned_ranges, "cell")
    assigned = assigned.filter(col("point").between(col("low"), col("high"))).select(
        "source_key", "slot"
    )
    return with_running_totals(assigned, ["slot"], {"block": lit(1)}, ["source_key"])


def _split_into_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into one segment per ``block`` they overlap in their source's stream, up to the source's quota."""
    shuffle_order = [xxhash64(lit(seed), "doc_id", "text_hash"), "row_id"]
    doc_offsets = with_running_totals(
        documents.filter(col("size") > 0),
        shuffle_order,
        {"before": col("size")},
        ["source_key"],
    )
    doc_offsets = lookup_join(doc_offsets, quotas, "source_key").filter(
        col("before") < col("quota")
    )
    doc_epochs = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0), expr("(quota - before - 1) div source_size")))
    )
    doc_start = col("epoch") * col("source_size") + col("before")
    doc_end = least(doc_start + col("size"), "quota")
    blocks = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    block_start = col("block") * block_words
    segment_start = greatest(doc_start, block_start)
    segment_end = least(doc_end, block_start + block_words)
    segment_columns = {
        "offset": segment_start - block_start,
        "start": segment_start - doc_start,
        "length": segment_end - segment_start,
    }
    return doc_epochs.withColumn("block", explode(blocks)).withColumns(segment_columns)
