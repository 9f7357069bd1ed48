"""Test that source mixing meets its targets with equal-sized, evenly interleaved blocks."""

import re
from collections import Counter

import numpy as np
import pytest

from puddlecast.llm.mixing import mix_sources
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

SOURCES = {"B": 2, "a": 150, "b": 10, "é": 30, None: 20}


@pytest.fixture(scope="module")
def corpus():
    names = [name for name, count in SOURCES.items() for _ in range(count)]
    valid_rows = [
        (i, generate_text(i, 20 + i % 90), None, name) for i, name in enumerate(names)
    ]
    return [
        *valid_rows,
        *((*row, None, "a") for row in make_edge_case_rows(long_words=3000)),
        (2000, None, None, "z"),
    ]


def reference_capped_allocation(sizes, weights):
    """Allocate by weight, capping each source at three times its size and redistributing until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        if not (
            over_cap := {
                name: 3 * sizes[name]
                for name in uncapped
                if weights[name] * scale > 3 * sizes[name]
            }
        ):
            return capped | {name: weights[name] * scale for name in uncapped}
        capped |= over_cap


def test_mix_meets_source_targets_and_interleaves_evenly_without_python_udfs(
    cluster, spark, corpus, capsys
):
    sizes = Counter()
    for _, text, _, source in corpus:
        sizes[source] += len(split_words(text))
    targets = reference_capped_allocation(
        sizes, {"B": 5, "a": 2, "b": 1, "z": 5, "é": 2, None: 1}
    )
    mix = mix_sources(documents(cluster, corpus), [5, 2, 1], block_words=50)
    source_by_id = {r[0]: r[3] for r in corpus}
    usage = rows(mix.usage())
    sampled_words = Counter()
    for doc_id, size, source_size, target, words in usage:
        assert (source_size, target) == (
            sizes[source_by_id[doc_id]],
            pytest.approx(targets[source_by_id[doc_id]]),
        )
        assert words <= 3 * size
        sampled_words[source_by_id[doc_id]] += words
    assert len(usage) == len(corpus) and sampled_words == pytest.approx(
        targets, abs=0.5
    )

    slots = {}
    for slot, offset, doc_id, length in rows(
        mix.schedule, "slot", "offset", "doc_id", "length"
    ):
        assert slots.get(slot, (source_by_id[doc_id], 0)) == (
            source_by_id[doc_id],
            offset,
        )
        slots[slot] = source_by_id[doc_id], offset + length
    assert sum(words != 50 for _, words in slots.values()) <= len(SOURCES)
    for name in SOURCES:
        source_mask = np.array([source == name for source, _ in slots.values()])
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4

    reversed_usage_df = mix_sources(
        documents(spark, corpus[::-1]), [5, 2, 1], block_words=50
    ).usage()
    assert rows(reversed_usage_df) == usage
    reversed_usage_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )


def test_weights_table_repeats_and_drops_whole_documents(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", None, "x"),
            (2, "c d e f g h", None, "y"),
            *[(None, "i", None, None)] * 2,
        ],
    )
    weights_df = create_small_dataframe(
        spark,
        [("x", 9.0), (None, 1.0), ("absent", 1.0)],
        "source string, weight double",
    )
    mixed_df = mix_sources(docs_df, weights_df).repeat(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(rows(mixed_df, "doc_id", "text")) == {(1, "a b"): 3, (None, "i"): 4}


def test_representative_duplicate_is_independent_of_row_order(spark):
    duplicates = [(1, "a b", lang, "x") for lang in ("xx", None, "yy")]
    forward_df, reversed_df = (
        documents(spark, ordered).coalesce(1)
        for ordered in (duplicates, duplicates[::-1])
    )
    mix = mix_sources(forward_df, [1])
    mixed_rows = rows(mix.repeat(forward_df), "doc_id", "text", "lang", "source")
    assert mixed_rows in [[row] * 3 for row in duplicates]
    assert (
        rows(mix.repeat(reversed_df), "doc_id", "text", "lang", "source") == mixed_rows
    )
