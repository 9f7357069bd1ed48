"""Exact near-duplicate search over embeddings, using int8 dot products as a prefilter with no false negatives.

A unit vector ``u`` is quantised to ``scale * codes`` with 8-bit codes, and stored with its quantisation error norm ``e``.
By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within ``e1 + e2 + e1 * e2`` of their cosine
similarity. Only pairs that could reach the threshold within that bound are recomputed in double precision.

Each label's vectors are partitioned into tiles, and each tile pair is a fixed-size unit of work, however large the
label. The number of tile pairs is quadratic in a label's distinct vectors, so labels should be cluster assignments.
Tiles store only quantised vectors. A full vector is fetched for a tile pair only if it has a candidate match there.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from puddlecast.llm.batches import to_bytes_array, limit_arrow_batch_bytes
from puddlecast.llm.components import (
    LINKS_SCHEMA,
    Links,
    Nodes,
    combine_links,
    build_distinct_nodes,
    aggregate_links,
    with_components,
)
from puddlecast.llm.relations import broadcast_if_small, lookup_join
from puddlecast.session import materialise, materialise_and_clean_up

_TILE = "space binary, tile bigint, n_tiles bigint, data struct<nodes binary, copies binary, packed binary>"
_PAIR = ["space", "i", "j"]
_CANDIDATES = "space binary, i bigint, j bigint, is_left boolean, node array<bigint>, copies array<bigint>"
# Tolerance well above the float32 rounding error of an estimate or its bound, both of which are about 1 or less.
_ROUNDING = 1e-5
_EXACT_FLOAT32_DIMENSIONS = 2**24 // 127**2
# Tiles are multiplied in square blocks of this many rows, which fit in the CPU cache.
_BLOCK_ROWS = 512
# A label that would fit in a few tiles is still split into up to this many, for parallelism.
_PARALLEL_TILES, _PARALLEL_ROWS = 8, 4096
_RECOMPUTED_VALUES = 2**20


def cluster_by_cosine_similarity(
    embeddings: DataFrame, threshold: float = 0.98, tile_bytes: int = 8 * 2**20
) -> DataFrame:
    """Cluster ``embeddings(vec_id, embedding, label)`` into connected components by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows are linked if they have
    the same label and dimension and their cosine similarity is at least ``threshold``; exact duplicates are always
    linked. ``component_id`` is the lowest id in the component, and ``kept`` is true for the row with that id.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a null or non-finite
    value. Rows with duplicate or null ids are processed normally, but ``component_id`` is null only if every id in the
    component is null. Empty input returns an empty result.
    """
    if not -1 <= threshold <= 1 or tile_bytes < 1:
        raise ValueError(
            "The threshold must lie between -1 and 1, and tiles must have a positive size"
        )
    return materialise_and_clean_up(
        partial(_compute_components, embeddings, threshold, tile_bytes), "classes"
    )


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise each vector to unit length and return its scale, quantisation error norm and int8 codes."""
    rescaled = _rescale_vectors(vectors)
    unit_vectors = rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return scales, errors.astype(np.float32), codes.astype(np.int8)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines while avoiding overflow or underflow in squares."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _compute_components(
    embeddings: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    blocking_key = unhex(md5(to_json(struct("label", size(vector)))))
    digest = struct(
        *[xxhash64(lit(half), "label", vector).alias(half) for half in ("high", "low")]
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        vector.alias("vector"),
        blocking_key.alias("space"),
        (size(vector) * (5 if is_float32 else 9) + 24).alias("n_bytes"),
        when(is_valid, digest).alias("digest"),
        monotonically_increasing_id().alias("row_id"),
    )
    rows = materialise(rows, "vectors")
    vectors = rows.filter(col("digest").isNotNull()).select(
        col("row_id").alias("node"), "vector"
    )
    nodes = materialise(
        build_distinct_nodes(rows, "vec_id", "space", "n_bytes"), "distinct-vectors"
    )

    limit_arrow_batch_bytes(embeddings.sparkSession)
    prefiltered = _build_tile_pairs(
        _build_tiles(vectors, nodes, tile_bytes)
    ).mapInArrow(partial(_find_candidate_nodes, threshold), _CANDIDATES)
    candidates = materialise(
        prefiltered.select(*_PAIR, "is_left", inline(arrays_zip("node", "copies"))),
        "close",
    )
    candidate_vectors = vectors.join(broadcast_if_small(candidates), "node")
    links = candidate_vectors.groupBy(*_PAIR).applyInArrow(
        lambda group: _verify_candidates(threshold, group), LINKS_SCHEMA
    )
    components = with_components(
        rows.select("vec_id", "digest"), "vec_id", nodes, links
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return components.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def _build_tiles(vectors: DataFrame, nodes: DataFrame, tile_bytes: int) -> DataFrame:
    """Build one row per tile. Vectors are quantised map-side, so only their codes are shuffled."""

    def pack_tile(members: pa.Table) -> pa.Table:
        ids, copies = (
            members[name].to_numpy().tobytes() for name in ("node", "copies")
        )
        packed = b"".join(to_bytes_array(members["packed"].combine_chunks()))
        data = pa.StructArray.from_arrays(
            [[ids], [copies], [packed]], ["nodes", "copies", "packed"]
        )
        return members.select(["space", "tile", "n_tiles"])[:1].append_column(
            "data", data
        )

    min_tiles = least(ceil(count("*") / _PARALLEL_ROWS), lit(_PARALLEL_TILES))
    tile_counts = nodes.groupBy("space").agg(
        greatest(ceil(F.sum("n_bytes") / tile_bytes), min_tiles).alias("n_tiles")
    )
    tile_assignments = lookup_join(nodes, tile_counts, "space").withColumn(
        "tile", pmod("digest.low", "n_tiles")
    )
    members = tile_assignments.drop("digest").join(
        vectors.mapInArrow(_pack_quantised_vectors, "node bigint, packed binary"),
        "node",
    )
    return materialise(
        members.groupBy("space", "tile").applyInArrow(pack_tile, _TILE), "tiles"
    )


def _build_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pair each tile with itself (null ``right``) and every later tile of its label. Joining on the pair avoids skew."""
    later_tiles = sequence("tile", col("n_tiles") - 1)
    earlier_tiles = sequence(lit(0), "tile")
    left = tiles.select(
        "space",
        col("tile").alias("i"),
        explode(later_tiles).alias("j"),
        col("data").alias("left"),
    )
    right = tiles.select(
        "space",
        explode(earlier_tiles).alias("i"),
        col("tile").alias("j"),
        col("data").alias("right"),
    )
    return left.join(right.filter(col("i") < col("j")).hint("merge"), _PAIR, "left")


def _pack_quantised_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Quantise and serialise each vector as a 4-byte scale, a 4-byte error norm and its int8 codes."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same_length_rows = batch.filter(lengths == length)
            scales, errors, codes = quantise(_to_matrix(same_length_rows["vector"]))
            packed = np.hstack([np.column_stack([scales, errors]).view(np.int8), codes])
            yield pa.record_batch(
                {
                    "node": same_length_rows["node"],
                    "packed": [row.tobytes() for row in packed],
                }
            )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


class _QuantisedBlock(NamedTuple):
    """A block of quantised vectors. ``places`` holds their row indices within the tile."""

    places: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    codes: np.ndarray


def _split_into_blocks(
    scales: np.ndarray, errors: np.ndarray, codes: np.ndarray
) -> list[_QuantisedBlock]:
    """Split a tile into blocks, casting its codes to a float dtype in which dot products are fast and still exact."""
    exact_dtype = (
        np.float32 if codes.shape[1] <= _EXACT_FLOAT32_DIMENSIONS else np.float64
    )
    arrays = (np.arange(len(codes)), scales, errors, codes.astype(exact_dtype))
    starts = range(0, len(codes), _BLOCK_ROWS)
    return [
        _QuantisedBlock(*(array[start : start + _BLOCK_ROWS] for array in arrays))
        for start in starts
    ]


def _generate_candidate_pairs(
    threshold: float, *tiles: list[_QuantisedBlock]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, block by block, the indices of pairs that may reach the threshold, within one tile or between two."""
    for left, right in (
        product(*tiles) if len(tiles) == 2 else combinations_with_replacement(*tiles, 2)
    ):
        upper_bounds = left.codes @ right.codes.T
        upper_bounds *= np.outer(left.scales, right.scales)
        upper_bounds += np.outer(1 + left.errors, 1 + right.errors) - 1
        rows, columns = np.divmod(
            np.flatnonzero(upper_bounds >= threshold - _ROUNDING), len(right.places)
        )
        if left is right:
            rows, columns = rows[rows < columns], columns[rows < columns]
        if len(rows):
            yield left.places[rows], right.places[columns]


def _decode_tile(data: dict[str, bytes]) -> tuple[Nodes, list[_QuantisedBlock]]:
    nodes = Nodes(
        *(np.frombuffer(data[name], np.int64) for name in ("nodes", "copies"))
    )
    packed = np.frombuffer(data["packed"], np.int8).reshape(len(nodes.ids), -1)
    scales, errors = packed[:, :8].copy().view(np.float32).T.copy()
    return nodes, _split_into_blocks(scales, errors, packed[:, 8:])


def _find_candidate_nodes(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, for each side of each tile pair, the nodes that have a candidate match in that pair."""
    for pair in (row for batch in batches for row in batch.to_pylist()):
        nodes_by_side, tiles = zip(
            *[_decode_tile(pair[side]) for side in ("left", "right") if pair[side]],
            strict=True
        )
        candidate_masks = [np.zeros(len(nodes.ids), bool) for nodes in nodes_by_side]
        for rows, columns in _generate_candidate_pairs(threshold, *tiles):
            candidate_masks[0][rows] = candidate_masks[-1][columns] = True
        for nodes, mask in zip(nodes_by_side, candidate_masks, strict=True):
            candidates = {
                "is_left": [nodes is nodes_by_side[0]],
                "node": [nodes.ids[mask]],
                "copies": [nodes.copies[mask]],
            }
            yield pa.record_batch({name: [pair[name]] for name in _PAIR} | candidates)


def _verify_candidates(threshold: float, candidates: pa.Table) -> pa.Table:
    """Return the verified links among one tile pair's candidates. Candidate pairs are recomputed, never stored."""
    is_left = candidates["is_left"].to_numpy()
    tiles = [
        candidates.filter(side_mask)
        for side_mask in (is_left, ~is_left)
        if side_mask.any()
    ]
    nodes = [
        Nodes(tile["node"].to_numpy(), tile["copies"].to_numpy()) for tile in tiles
    ]
    vectors = [
        _rescale_vectors(_to_matrix(tile["vector"].combine_chunks())) for tile in tiles
    ]

    def generate_links() -> Iterator[Links]:
        for rows, columns in _generate_candidate_pairs(
            threshold, *[_split_into_blocks(*quantise(side)) for side in vectors]
        ):
            is_match = (
                _compute_cosine_similarities(vectors[0], vectors[-1], rows, columns)
                >= threshold
            )
            yield aggregate_links(
                nodes[0], nodes[-1], rows[is_match], columns[is_match]
            )

    return pa.Table.from_batches(
        combine_links(generate_links()),
        pa.schema(dict.fromkeys(Links._fields, pa.int64())),
    )


def _compute_cosine_similarities(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(rows))
    chunk_size = max(_RECOMPUTED_VALUES // left.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        u, v = left[rows[chunk]], right[columns[chunk]]
        similarities[chunk] = np.vecdot(u, v) / (
            np.sqrt(np.vecdot(u, u)) * np.sqrt(np.vecdot(v, v))
        )
    return similarities
