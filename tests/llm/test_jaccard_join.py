"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from puddlecast.llm import jaccard_join
from puddlecast.llm.components import connected_components
from puddlecast.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard_similarity,
)
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_connected_components,
    generate_text,
    split_words,
)


def brute_force_jaccard_join(corpus, width, percent):
    word_lists = [split_words(text, lower=True) for _, text in corpus]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in word_lists
    ]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = reference_connected_components(
        [doc_id for doc_id, _ in corpus], is_linked
    )
    return [
        (row[0], len(shingles), *component)
        for row, shingles, component in zip(
            corpus, shingle_sets, components, strict=True
        )
    ]


def make_near_duplicate_corpus():
    """Build a cluster spanning several groups, a chain, many exact copies, a shared passage, and borderline pairs."""
    rng = random.Random(1)
    base_words = generate_text(1, 150).split()
    chain_words = generate_text(2, 400).split()
    texts = []
    for _ in range(200):
        edited = list(base_words)
        for _ in range(rng.randrange(5)):
            edited[rng.randrange(len(base_words))] = rng.choice(["x", "y", "z"])
        texts.append(" ".join(edited))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [generate_text(3, 40)] * 100 + [generate_text(3, 40).upper()]
    texts += [
        f"{generate_text(4, 80)} {generate_text(100 + i, i)}" for i in range(1, 50)
    ]
    for prefix, sizes in {"a": (12, 11), "b": (14, 12), "c": (11, 10)}.items():
        texts += [" ".join(f"{prefix}{i}" for i in range(size)) for size in sizes]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        *make_edge_case_rows(),
        (2000, generate_text(99, 59_000)),
    ]


@pytest.mark.parametrize(
    ("session", "width", "percent"),
    [("cluster", 3, 90), ("spark", 5, 80), ("spark", 1, 30)],
)
def test_clusters_and_link_counts_match_brute_force(
    request, monkeypatch, session, width, percent
):
    monkeypatch.setattr(jaccard_join, "_PROBES_PER_TASK", 2)
    corpus = make_near_duplicate_corpus()
    clusters_df = cluster_by_jaccard_similarity(
        documents(request.getfixturevalue(session), corpus), width, percent / 100
    )
    assert_same_rows(
        clusters_df.collect(), brute_force_jaccard_join(corpus, width, percent)
    )


@pytest.mark.parametrize("percent", [50, 90])
def test_links_are_independent_of_group_assignment(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard_join, "SEATS", 1)
    corpus = make_near_duplicate_corpus()[::2]
    clusters_df = cluster_by_jaccard_similarity(
        documents(spark, corpus), 3, percent / 100
    )
    assert_same_rows(
        clusters_df.collect(), brute_force_jaccard_join(corpus, 3, percent)
    )


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_dedup_keeps_one_document_per_cluster_with_all_columns(request, session):
    text, unique_text, hot_text, null_id_text = (
        generate_text(seed, 200) for seed in range(4)
    )
    retained_rows = [
        (None, null_id_text),
        (1, f"{text} end"),
        (3, unique_text),
        (4, None),
        (4, None),
        (5, ""),
        (6, hot_text),
    ]
    duplicate_rows = [
        (3, text),
        (2, text),
        (None, text),
        (None, null_id_text),
        (7, hot_text),
        *[(6, hot_text)] * 60,
    ]
    spark = request.getfixturevalue(session)
    deduped_df = drop_near_duplicates(documents(spark, duplicate_rows + retained_rows))
    expected_df = documents(spark, retained_rows)
    assert deduped_df.dtypes == expected_df.dtypes
    assert_same_rows(deduped_df.collect(), expected_df.collect())


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard_similarity(documents(spark, []), threshold=0)


def test_connected_components_handles_long_chain_and_large_star(cluster):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((node, 999) for node in range(400, 600)),
        (700, 700),
    ]
    components_df = connected_components(
        create_small_dataframe(cluster, edges, "node bigint, root bigint")
    )
    assert rows(components_df) == [(node, 0) for node in range(1, 300)] + [
        (node, 400) for node in [*range(401, 600), 999]
    ]
