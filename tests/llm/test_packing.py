"""Test that sequence packing preserves every token id, respects capacity and needs little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from puddlecast.llm import packing
from puddlecast.llm.packing import (
    partition_by_differencing,
    pack_documents,
    build_padded_sequences,
    plan_windows,
)
from puddlecast.llm.queries import BYTE_TOKENIZER
from puddlecast.llm.tokens import resolve_tokenizer_path
from tests.helpers import rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)


def test_differencing_matches_known_partitions():
    assert [total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


def test_window_count_increases_until_all_documents_fit():
    assert sorted(plan_windows([6, 6, 6], 10, 0.03)) == [
        [(0, 0, 6)],
        [(1, 0, 6)],
        [(2, 0, 6)],
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 32))
def test_windows_cover_each_position_once(lengths, capacity):
    windows = plan_windows(lengths, capacity, 0)
    covered = [
        (doc, pos)
        for window in windows
        for doc, start, length in window
        for pos in range(start, start + length)
    ]
    assert sorted(covered) == [
        (doc, pos) for doc, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(0 < sum(chunk[2] for chunk in window) <= capacity for window in windows)
    assert len(windows) <= -(-sum(lengths) // capacity) + 1


@pytest.mark.parametrize(
    ("lengths", "most_pieces"),
    [([1100] * 500, 4), (np.random.default_rng(0).lognormal(6.4, 1, 600) + 1, 1.3)],
)
def test_documents_are_split_only_as_needed_to_limit_padding(lengths, most_pieces):
    windows = plan_windows(list(map(int, lengths)), 2048, 0.03)
    assert sum(lengths) / (2048 * len(windows)) > 0.965
    assert sum(map(len, windows)) <= most_pieces * len(lengths)


def test_chunks_contain_each_token_once_and_fill_sequences_contiguously(
    cluster, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 10)
    corpus = [
        *((n, generate_text(n, 3 * n)) for n in range(60)),
        *make_edge_case_rows(long_words=20_000),
    ]
    chunks_df = pack_documents(
        documents(cluster, corpus),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        1,
        capacity=256,
    )
    packed_tokens = Counter()
    sequences = defaultdict(bytes)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        assert (4 * chunk.offset, 4 * chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(chunk.ids),
        )
        sequences[chunk.sequence_id] += chunk.ids
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        packed_tokens.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text, BYTE_TOKENIZER), 1])
        for doc_id, text in corpus
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    padded = dict(rows(build_padded_sequences(chunks_df, 7, 256), "sequence_id", "ids"))
    assert padded == {
        sequence_id: ids + b"\7\0\0\0" * (256 - len(ids) // 4)
        for sequence_id, ids in sequences.items()
    }
