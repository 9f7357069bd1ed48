"""Test embedding deduplication against all-pairs cosine similarity in double precision."""

import numpy as np
import pytest

from puddlecast.llm import embedding_dedup
from puddlecast.llm.embedding_dedup import cluster_by_cosine_similarity, quantise
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import reference_connected_components, with_colliding_columns


def make_embeddings_df(spark, vectors, element_type="float"):
    return with_colliding_columns(
        create_small_dataframe(
            spark, vectors, f"vec_id bigint, embedding array<{element_type}>, label int"
        )
    )


def test_links_are_exact_on_both_sides_of_threshold(cluster, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    point_cloud = basis[0] + rng.normal(0, 0.037, (150, 16))
    # Similarities of neighbours on this arc are within 1e-6 of the threshold, far below 8-bit quantisation resolution.
    angles = np.cumsum(np.arccos(0.98 + rng.choice([-1e-6, 1e-6, 1e-6], 25)))
    arc = np.outer(np.cos(angles), basis[1]) + np.outer(np.sin(angles), basis[2])
    vectors = (
        np.vstack([point_cloud, arc * 1e20, [point_cloud[0]] * 60, -point_cloud[:5]])
        .astype(np.float32)
        .tolist()
    )
    valid_rows = [(i, vector, i % 7 // 6) for i, vector in enumerate(vectors)]
    valid_rows += [
        valid_rows[1],
        (None, vectors[2], 0),
        (900, [1.0, 0.0], 0),
        (901, [2.0, 0.125], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    invalid_rows = [
        (1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)
    ]
    invalid_rows += [(2000, vectors[0], None), (2001, vectors[0], None)]

    def is_linked(i, j):
        (_, a, label_a), (_, b, label_b) = valid_rows[i], valid_rows[j]
        return (label_a, len(a)) == (label_b, len(b)) and np.dot(
            a, b
        ) >= 0.98 * np.sqrt(np.dot(a, a) * np.dot(b, b))

    ids = [row[0] for row in valid_rows]
    expected = [
        (i, n, min_id, i == min_id)
        for i, (min_id, n) in zip(
            ids, reference_connected_components(ids, is_linked), strict=True
        )
    ]
    expected += [(row[0], 0, row[0], True) for row in invalid_rows]
    assert_same_rows(
        cluster_by_cosine_similarity(
            make_embeddings_df(cluster, valid_rows + invalid_rows), tile_bytes=4000
        ).collect(),
        expected,
    )


def test_handles_doubles_of_extreme_magnitude(spark):
    vectors = [(1, [1e300, 1e300], 0), (2, [1e-310, 1.1e-310], 0), (3, [1e300, 0.0], 0)]
    clusters_df = cluster_by_cosine_similarity(
        make_embeddings_df(spark, vectors, "double")
    )
    assert rows(clusters_df, "vec_id", "kept") == [(1, True), (2, False), (3, True)]


def test_keeps_unmatched_vectors_of_mixed_dimensions(spark):
    vectors = [
        (1, [1.0], 0),
        (2, [-1.0], 0),
        (3, [1.0, 0.0], 0),
        (4, [0.0, 1.0], 0),
        (5, [1.0, 0.0, 0.0], 0),
    ]
    assert rows(
        cluster_by_cosine_similarity(make_embeddings_df(spark, vectors), tile_bytes=20)
    ) == [(n, 0, n, True) for n in range(1, 6)]


def test_empty_input_returns_no_clusters(spark):
    assert rows(cluster_by_cosine_similarity(make_embeddings_df(spark, []))) == []


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_quantisation_error_is_within_bound(dimensions):
    vectors = np.random.default_rng(dimensions).standard_cauchy((200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales, errors, codes = (part.astype(float) for part in quantise(vectors))
    cosine_errors = np.abs(
        codes @ codes.T * np.outer(scales, scales) - unit_vectors @ unit_vectors.T
    )
    assert (cosine_errors <= np.outer(1 + errors, 1 + errors) - 1 + 1e-7).all()
