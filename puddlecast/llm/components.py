"""Cluster near-duplicates from similarity links without materialising all linked pairs.

Exact duplicates are first collapsed into one node. For each node, comparison tasks emit only the number of linked rows
and one representative node of its cluster. Spark then merges these partial results into connected components.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from puddlecast.llm.relations import lookup_join
from puddlecast.session import materialise

LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"
_MAX_BUFFERED_NODES = 500_000


class Nodes(NamedTuple):
    """Node ids and the number of rows that each node represents."""

    ids: np.ndarray
    copies: np.ndarray


class Links(NamedTuple):
    """For each node, a representative of its component and the number of directly linked rows."""

    node: np.ndarray
    root: np.ndarray
    n_links: np.ndarray


def aggregate_links(
    left: Nodes, right: Nodes, left_indices: np.ndarray, right_indices: np.ndarray
) -> Links:
    """Aggregate the links from ``left[left_indices]`` to ``right[right_indices]``. Each pair must appear only once."""
    ids = np.concatenate([left.ids, right.ids])
    right_indices = right_indices + len(left.ids)
    copies = np.concatenate([left.copies, right.copies])
    n_links = np.bincount(left_indices, copies[right_indices], len(ids)) + np.bincount(
        right_indices, copies[left_indices], len(ids)
    )
    linked = np.flatnonzero(n_links)
    return Links(
        ids[linked],
        ids[_find_roots(len(ids), left_indices, right_indices)[linked]],
        n_links[linked],
    )


def combine_links(partial_links: Iterable[Links]) -> Iterator[pa.RecordBatch]:
    """Merge a task's links into ``LINKS_SCHEMA`` batches, with one row per node in each flush of a bounded buffer."""
    buffer, n_buffered = [], 0
    for links in partial_links:
        if len(links.node):
            buffer.append(links)
            n_buffered += len(links.node)
        if n_buffered >= _MAX_BUFFERED_NODES:
            yield _merge_links(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _merge_links(buffer)


def build_distinct_nodes(
    df: DataFrame, id_column: str, *shared_columns: str
) -> DataFrame:
    """Return one node per non-null ``digest``: its minimum ``row_id``, row count, minimum id and ``shared_columns``."""
    grouped = df.filter(col("digest").isNotNull()).groupBy("digest", *shared_columns)
    return grouped.agg(
        F.min("row_id").alias("node"),
        count("*").alias("copies"),
        F.min(id_column).alias("first_id"),
    )


def with_components(
    df: DataFrame, id_column: str, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to the rows that ``nodes`` was built from. Exact duplicates count as linked.

    Linked rows also get a ``root``, which identifies the component even when ids are null or duplicated.
    """
    links = materialise(links, "links")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_roots = nodes.join(degrees, "node", "left").join(
        connected_components(links), "node", "left"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    node_roots = node_roots.select(
        "digest",
        "first_id",
        coalesce("root", "node").alias("root"),
        n_links.alias("n_links"),
    )
    linked_nodes = materialise(node_roots.filter(col("n_links") > 0), "linked")
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup_join(linked_nodes, component_ids, "root").select(
        "digest", "root", "component_id", "n_links"
    )
    singleton_defaults = {
        "component_id": coalesce("component_id", id_column),
        "n_links": coalesce("n_links", lit(0)),
    }
    return lookup_join(df, components, "digest", "left").withColumns(singleton_defaults)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges(node, root)`` to the minimum node of its component, omitting the minimum nodes.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so a chain of n nodes takes about log n
    iterations. Each node's minimum neighbour is computed by aggregation, and Spark can split the join that attaches it
    to the edges.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("lowest")

    def with_min_neighbour(edges_df: DataFrame) -> DataFrame:
        min_neighbours_df = materialise(
            edges_df.groupBy("node").agg(least(node, F.min(root)).alias("lowest")),
            "minima",
        )
        return lookup_join(edges_df, min_neighbours_df, "node")

    def canonicalise_edges(src, dst, edges_df: DataFrame) -> DataFrame:
        oriented_df = edges_df.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        return materialise(oriented_df.filter(node != root).distinct(), "edges")

    edges = canonicalise_edges(node, root, edges)
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        edges = canonicalise_edges(
            root, min_neighbour, with_min_neighbour(symmetric_edges).filter(root > node)
        )
        if not _is_star_forest(edges):
            endpoints = with_min_neighbour(edges).select(
                explode(array(node, root)).alias("end"), min_neighbour
            )
            edges = canonicalise_edges("end", min_neighbour, endpoints)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    is_non_leaf_source = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_non_leaf_source.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _find_roots(n_vertices: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum vertex in each vertex's component, using hooking and pointer jumping."""
    parents = np.arange(n_vertices)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _merge_links(partial_links: list[Links]) -> pa.RecordBatch:
    node, root, n_links = map(np.concatenate, zip(*partial_links, strict=True))
    ids, inverse_indices = np.unique(np.concatenate([node, root]), return_inverse=True)
    node, root = np.split(inverse_indices, 2)
    totals = np.bincount(node, n_links, len(ids)).astype(np.int64)
    return pa.record_batch(
        {"node": ids, "root": ids[_find_roots(len(ids), node, root)], "n_links": totals}
    )
