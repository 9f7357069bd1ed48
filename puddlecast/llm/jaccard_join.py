"""Exact Jaccard self-join on word shingles, through a token-group matrix (after Li, Yu and Koudas, 2021).

Similar documents are put into groups of up to 64, and each group stores the union of its shingles. A document shares
no more with any member than with that union, so a group is opened only for documents whose overlap with the union
reaches the threshold. The matrix is sparse and is never multiplied out:

1. A document may lack only so many of its shingles in a partner: its *slack*. One with more shingles than that outside
   the union of all other documents qualifies for no group, and needs no place in one.
2. Two linked documents share one of their ``slack + 1`` rarest shingles, and one more for each further one taken. Only
   those cells of the matrix are joined, so a passage or phrase that many documents share leads nowhere unless they
   consist of little else.
3. For the groups met, the overlap with the union is counted. Where it qualifies, members are compared exactly.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from puddlecast.llm.batches import (
    Words,
    lengths_to_offsets,
    lengths_to_run_ids,
    text_or_empty,
    rebatch_by_text_bytes,
    prepare_texts_for_udf,
)
from puddlecast.llm.components import (
    LINKS_SCHEMA,
    Links,
    Nodes,
    combine_links,
    build_distinct_nodes,
    aggregate_links,
    with_components,
)
from puddlecast.llm.relations import broadcast_if_small, lookup_join, deduplicate_by_key
from puddlecast.operators.frames import salted_join, spread
from puddlecast.operators.running_totals import with_running_totals
from puddlecast.session import materialise, materialise_and_clean_up

# A group's members are the bits of one 64-bit word, its "seats". Long documents fill a group before the seats run out.
SEATS = 64
GROUP_SHINGLES = 16_384
_ANCHORS = 4
_EXTRA_PROBES = 8
_PROBES_PER_TASK = 256

_SKETCH = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, anchors array<bigint>, band array<bigint>"
_GROUP = (
    "group_id bigint, nodes array<bigint>, copies array<bigint>, sizes array<bigint>, "
    "tokens array<bigint>, seats array<bigint>"
)
_PROBE = "group_id bigint, token bigint, asking bigint, needed bigint"


def cluster_by_jaccard_similarity(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows link if the Jaccard similarity of their sets of shingles is at least ``threshold``, compared in integers.
    A-Z are lower-cased, and shingles are told apart by 64-bit hashes. ``component_id`` is the lowest id that links
    lead to, and ``n_links`` the number of other rows linked directly, exact copies included.

    A text with fewer than ``shingle_words`` words has one shingle. A null or blank text has none and links with
    nothing. Texts of any length are used whole. Rows with equal or null ids are documents like any other, but a null
    id names a component only if it has no other. An empty table gives an empty result.
    """
    columns = ["doc_id", "n_shingles", "component_id", "n_links"]
    return materialise_and_clean_up(
        lambda: _compute_components(docs, shingle_words, threshold).select(*columns),
        "classes",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Exactly one row of each class of :func:`jaccard_classes`, with all the columns of ``docs``.

    The row with the lowest id stays, and one with a null id only if its class has no other. Ties go by the hash of the
    text and then by the other columns, so reruns agree, and a repeated row stays once. Unlike texts that share an id
    are judged separately. Null and blank texts link with nothing and all stay. An empty table gives an empty result.
    """
    fates = materialise_and_clean_up(
        lambda: _build_dedup_decisions(
            _compute_components(docs, shingle_words, threshold)
        ),
        "fates",
    )
    identity = col("doc_id").cast("bigint"), xxhash64(text_or_empty()).alias(
        "text_hash"
    )
    rows = docs.select(*identity, struct("*").alias("row")).select(
        _row_key().alias("row_key"), "row"
    )
    untouched = lookup_join(rows, fates, "row_key", "left").filter(
        col("stays").isNull()
    )
    repeated = lookup_join(rows, fates.filter("stays"), "row_key")
    return untouched.select("row.*").union(
        deduplicate_by_key(repeated, "row_key").select("row.*")
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.windows(width)[1].view(np.int64)
    starts = lengths_to_offsets(np.maximum(words.counts - width + 1, 0))
    first_words = lengths_to_offsets(words.counts)
    sets = []
    for index, count in enumerate(words.counts):
        if 0 < count < width:
            whole = xxh3_64_intdigest(
                words.hashes[first_words[index] : first_words[index + 1]].tobytes()
            )
            sets.append(np.array([whole], np.uint64).view(np.int64))
        else:
            ordered = np.sort(hashes[starts[index] : starts[index + 1]])
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return sets


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    least = Fraction(threshold).limit_denominator(10_000)
    texts = prepare_texts_for_udf(docs).withColumn("text_hash", xxhash64("text"))
    sketches = spread(texts).mapInArrow(
        partial(_compute_sketches, shingle_words, least), _SKETCH
    )
    sketches = materialise(
        sketches.withColumn("row_id", monotonically_increasing_id()), "sketches"
    )
    nodes = materialise(build_distinct_nodes(sketches, "doc_id", "n_shingles"), "sets")

    members = _assign_groups(sketches, _filter_candidate_sets(sketches, nodes, least))
    matrix = _build_token_group_matrix(texts, members, shingle_words)
    visits = matrix.withColumn("is_visit", lit(False)).unionByName(
        _build_cross_group_queries(matrix, _find_candidate_group_pairs(matrix, least))
    )
    by_group = visits.repartition("group_id").sortWithinPartitions(
        "group_id", "is_visit"
    )
    links = by_group.mapInArrow(
        lambda batches: combine_links(_compare_groups(least, batches)), LINKS_SCHEMA
    )
    return with_components(
        sketches.select("doc_id", "text_hash", "n_shingles", "digest"),
        "doc_id",
        nodes,
        links,
    )


def _build_dedup_decisions(classes: DataFrame) -> DataFrame:
    """Each ``row_key`` of which some row has to go, and whether one of its rows ``stays``."""
    linked = (
        classes.filter(col("n_links") > 0)
        .groupBy(_row_key().alias("row_key"), "root")
        .count()
    )
    linked = materialise(linked, "linked-rows")
    first = min_by("row_key", struct(col("row_key.doc_id").isNull(), "row_key")).alias(
        "row_key"
    )
    chosen = (
        linked.groupBy("root").agg(first).select("row_key", lit(True).alias("stays"))
    )
    fates = linked.join(chosen, "row_key", "left").fillna({"stays": False})
    return fates.filter(~col("stays") | (col("count") > 1)).select("row_key", "stays")


def _meets_threshold(overlap, size, least: Fraction):
    """Whether ``overlap / size`` reaches the threshold; for arrays and columns alike."""
    return overlap * least.denominator >= size * least.numerator


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def _compute_sketches(
    width: int, least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per text: the size and digest of its set, its lowest hashes, and those in a fixed band of the hash range.

    The band is a little wider than the slack, which is enough to show that most documents have no partner.
    """
    band_end = min(int((1.1 - least) * 2**64) - 2**63, 2**63 - 1)
    for batch in rebatch_by_text_bytes(batches):
        sets = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(tokens) for tokens in sets],
                "digest": pa.array(
                    [
                        xxh3_128_digest(tokens) if len(tokens) else None
                        for tokens in sets
                    ],
                    pa.binary(),
                ),
                "anchors": _to_list_array([tokens[:_ANCHORS] for tokens in sets]),
                "band": _to_list_array([tokens[tokens <= band_end] for tokens in sets]),
            }
        )


def _filter_candidate_sets(
    sketches: DataFrame, nodes: DataFrame, least: Fraction
) -> DataFrame:
    """The sets that still qualify once the shingles in their band that no other set has are taken away."""
    firsts = nodes.select(col("node").alias("row_id"))
    copies = materialise(
        sketches.select("row_id").join(firsts, "row_id", "left_anti"), "copies"
    )
    originals = sketches.join(broadcast_if_small(copies), "row_id", "left_anti")
    tokens = originals.select("row_id", explode("band").alias("token"))
    holders = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("row_id").alias("node")
    )
    private = (
        holders.filter(col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    shared = col("n_shingles") - coalesce("private", lit(0))
    return nodes.join(private, "node", "left").filter(
        _meets_threshold(shared, col("n_shingles"), least)
    )


def _assign_groups(sketches: DataFrame, linkable: DataFrame) -> DataFrame:
    """Give each set a ``group_id``: line the sets up by the most popular of their lowest hashes, and cut the line.

    Similar sets have mostly the same lowest hashes. A family of any size just fills as many groups as it needs.
    """
    described = sketches.select(
        col("row_id").alias("node"), "doc_id", "text_hash", "n_shingles", "anchors"
    )
    sets = materialise(
        described.join(linkable.select("node", "copies"), "node"), "linkable"
    )
    ballots = sets.withColumn("anchor", explode("anchors"))
    votes = materialise(
        ballots.groupBy("anchor").count().filter(col("count") > 1), "votes"
    )
    columns = ["node", "doc_id", "text_hash", "n_shingles", "copies"]
    favourite = F.max(struct("count", "anchor"))["anchor"].alias("anchor")
    anchored = (
        salted_join(ballots, votes, ["anchor"], "left", counted_in="count")
        .groupBy(*columns)
        .agg(favourite)
    )
    room = greatest("n_shingles", lit(GROUP_SHINGLES // SEATS))
    lined_up = with_running_totals(
        anchored, ["anchor", "n_shingles", "node"], {"filled": room}
    )
    # A huge set takes a group that lies wholly within its own stretch of the line, and so has it to itself.
    is_huge = (col("n_shingles") >= 2 * GROUP_SHINGLES).cast("int")
    group_id = (expr(f"filled div {GROUP_SHINGLES}") + is_huge).alias("group_id")
    return materialise(
        lined_up.select(_row_key().alias("row_key"), "node", "copies", group_id),
        "members",
    )


def _row_key() -> Column:
    return struct("doc_id", "text_hash")


def _build_token_group_matrix(
    texts: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """One row per group: its members, the sorted union of their shingles, and for each the seats that hold it."""

    def union_of(group: pa.Table) -> pa.Table:
        sets = compute_shingle_sets(group["text"].combine_chunks(), width)
        sizes = np.array([len(tokens) for tokens in sets])
        tokens, cells = np.unique(np.concatenate(sets), return_inverse=True)
        seats = np.zeros(len(tokens), np.int64)
        np.bitwise_or.at(seats, cells, 1 << lengths_to_run_ids(sizes))
        arrays = _Group(
            group["node"].to_numpy(), group["copies"].to_numpy(), sizes, tokens, seats
        )._asdict()
        return pa.table(
            {"group_id": group["group_id"][:1]}
            | {name: _to_list_array([array]) for name, array in arrays.items()}
        )

    chosen = texts.select(_row_key().alias("row_key"), "text").join(
        broadcast_if_small(members), "row_key"
    )
    once = chosen.select("group_id", "node", "copies", "text").distinct()
    return materialise(
        once.groupBy("group_id").applyInArrow(union_of, _GROUP), "matrix"
    )


class _Group(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    seats: np.ndarray

    @classmethod
    def at(cls, rows: pa.RecordBatch | pa.Table, index: int) -> "_Group":
        return cls(*[rows[name][index].values.to_numpy() for name in cls._fields])

    def holders(self, cells: np.ndarray) -> np.ndarray:
        """A row of zeros and ones for each of ``cells``, with a column per member."""
        packed = self.seats[cells].astype("<i8").view(np.uint8).reshape(-1, 8)
        return np.unpackbits(packed, axis=1, count=len(self.nodes), bitorder="little")


def _find_candidate_group_pairs(matrix: DataFrame, least: Fraction) -> DataFrame:
    """The pairs of a ``query_group`` and a higher group that share enough probes, with the seats ``asking``."""
    cells = matrix.select(
        col("group_id").alias("holder"), explode("tokens").alias("token")
    )
    spans = (
        cells.groupBy("token")
        .agg(F.count("*").alias("n_groups"))
        .filter(col("n_groups") > 1)
    )
    shared = salted_join(
        cells, materialise(spans, "spans"), ["token"], counted_in="n_groups"
    )
    with_shared = matrix.groupBy("group_id").cogroup(shared.groupBy("holder"))
    probes = materialise(
        with_shared.applyInArrow(
            lambda group, its: _build_prefix_probes(least, group, its), _PROBE
        ),
        "probes",
    )

    sizes = probes.groupBy("token").agg(
        ceil(F.count("*") / _PROBES_PER_TASK).alias("n_salts")
    )
    sized = lookup_join(
        probes, sizes.filter(col("n_salts") > 1), "token", "left"
    ).fillna({"n_salts": 1})
    salts = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
    asking = sized.select("*", salts).withColumnsRenamed(
        {"group_id": "query_group", "needed": "query_needs"}
    )
    asked = sized.select(
        "token",
        pmod(xxhash64("group_id"), "n_salts").alias("salt"),
        "group_id",
        "needed",
    )
    met = asking.join(asked, ["token", "salt"]).filter(
        col("query_group") < col("group_id")
    )
    enough = F.count("*") >= F.min(F.least("query_needs", "needed"))
    pairs = met.groupBy("query_group", "group_id").agg(
        bit_or("asking").alias("asking"), enough.alias("enough")
    )
    return pairs.filter("enough")


def _build_cross_group_queries(matrix: DataFrame, reached: DataFrame) -> DataFrame:
    """For each group, the members of other groups that have reached it, in rows like those of the matrix."""
    visitors = reached.join(
        matrix.withColumnRenamed("group_id", "query_group"), "query_group"
    )
    visitors = visitors.withColumn(
        "seats", transform("seats", lambda seats: seats.bitwiseAND(col("asking")))
    )
    tokens = F.filter("tokens", lambda _, cell: col("seats")[cell] != 0).alias("tokens")
    seats = F.filter("seats", lambda held: held != 0).alias("seats")
    return visitors.select(
        "group_id",
        "nodes",
        "copies",
        "sizes",
        tokens,
        seats,
        lit(True).alias("is_visit"),
    )


def _build_prefix_probes(least: Fraction, row: pa.Table, shared: pa.Table) -> pa.Table:
    """The rarest shingles of a group's members, each with the seats ``asking`` for it and the hits ``needed``.

    A member leaves out its commonest shingles: so many that, with one hit fewer than needed, they make no link.
    """
    group = _Group.at(row, 0)
    overlap = -(-group.sizes * least.numerator // least.denominator)
    needed = np.minimum(
        1 + np.minimum((group.sizes - overlap) // 3, _EXTRA_PROBES), overlap
    )
    shared = shared.sort_by([("n_groups", "descending"), ("token", "ascending")])
    held = group.holders(np.searchsorted(group.tokens, shared["token"].to_numpy()))
    asks = held & (held.cumsum(axis=0, dtype=np.int64) > overlap - needed)
    probes = {
        "group_id": shared["holder"],
        "token": shared["token"],
        "asking": np.bitwise_or.reduce(asks << np.arange(len(group.nodes)), axis=1),
        "needed": np.where(asks, needed, needed.max()).min(axis=1),
    }
    return pa.table(probes).filter(asks.any(axis=1))


def _compare_groups(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Links]:
    """Compare each group with itself and with the visitors that follow it."""
    for batch in batches:
        for index, is_visit in enumerate(batch["is_visit"].to_pylist()):
            queries = _Group.at(batch, index)
            if not is_visit:
                group = queries
            rows, columns = _find_similar_pairs(least, queries, group)
            counted = is_visit | (rows < columns)
            sides = Nodes(queries.nodes, queries.copies), Nodes(
                group.nodes, group.copies
            )
            yield aggregate_links(*sides, rows[counted], columns[counted])


def _find_similar_pairs(
    least: Fraction, queries: _Group, group: _Group
) -> tuple[np.ndarray, np.ndarray]:
    """The seats of all similar pairs. Only queries whose overlap with the union qualifies are compared with members."""
    cells = np.searchsorted(group.tokens, queries.tokens) % len(group.tokens)
    in_union = np.flatnonzero(group.tokens[cells] == queries.tokens)
    held = queries.holders(in_union)
    admitted = np.flatnonzero(
        _meets_threshold(held.sum(axis=0, dtype=np.int64), queries.sizes, least)
    )
    if not len(admitted):
        return admitted, admitted
    overlaps = (
        held[:, admitted].T.astype(float) @ group.holders(cells[in_union]).astype(float)
    ).astype(np.int64)
    rows, columns = np.nonzero(
        _meets_threshold(
            overlaps, queries.sizes[admitted, None] + group.sizes - overlaps, least
        )
    )
    return admitted[rows], columns
