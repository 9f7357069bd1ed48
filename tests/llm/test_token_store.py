"""Exact round-trip tests for token encoding, grammar compression and the token store."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from puddlecast.llm import tokens
from puddlecast.llm.grammar import Grammar, compress
from puddlecast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from puddlecast.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from puddlecast.llm.tokens import Encoder, resolve_tokenizer_path
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)
from tests.test_task_retries import inject_task_failure

PHRASE_TOKEN_IDS = st.lists(st.integers(0, 5), min_size=1, max_size=5)
TEXT_FRAGMENTS = [
    *"aAzé×İΣς9.,!#'|\u0301\u00a0\u2003\x85\x1c\t\r\n   💧漢",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS)
            | st.characters(codec="utf-8", max_codepoint=0x3100)
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, counts = encoder(name).encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=2
    )
    expected = [[*reference_token_ids(text, name), 2] for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_character_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    text = " ".join(f"{char} {char}x x{char}{char}." for char in map(chr, range(0x600)))
    assert encoder(name).encode(pa.array([text]))[0].tolist() == reference_token_ids(
        text, name
    )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(tokenizer_config)).encode(pa.array(["one, two."]))
    assert ids.tolist() == reference_token_ids(" one, two.", BYTE_TOKENIZER)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(PHRASE_TOKEN_IDS, st.integers(1, 300)), min_size=1), st.data()
)
def test_grammar_decodes_any_token_range(runs, data):
    ids = (
        np.concatenate([np.tile(phrase, repeats) for phrase, repeats in runs]) * 30_000
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert np.array_equal(grammar.decode(0, len(ids)), ids)
    assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


@pytest.mark.parametrize("vocabulary", [50, 200_000])
def test_repeated_passages_compress_to_nested_rules(vocabulary):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            rng.integers(vocabulary, size=70_000),
            np.tile(rng.integers(vocabulary, size=500), 600),
        ]
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 4 and grammar.lengths.max() >= 32
    assert np.array_equal(
        grammar.lengths[len(grammar.alphabet) :],
        grammar.lengths[grammar.rules].sum(axis=1),
    )
    for start in [
        0,
        *rng.integers(len(ids) - 9000, size=20),
        int(grammar.marks[3]),
        len(ids) - 9000,
    ]:
        assert np.array_equal(
            grammar.decode(start, start + 9000), ids[start : start + 9000]
        )


def test_store_writes_all_rows_in_order_and_supports_range_reads(cluster, tmp_path):
    corpus = [
        *((7 * n % 60, generate_text(n, 5 * n)) for n in range(60)),
        *make_edge_case_rows(),
    ]
    path = str(tmp_path / "store")
    write_token_store(
        documents(cluster, corpus),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        shard_tokens=2000,
    )
    stored_rows = read_token_store(cluster, path).orderBy("start").collect()
    expected = [
        (
            doc_id,
            np.array([*reference_token_ids(text, WORD_TOKENIZER), 2], "<u4").tobytes(),
        )
        for doc_id, text in corpus
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in corpus[:-1]),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]

    token_bytes = b"".join(row.ids for row in stored_rows)
    for start, stop in [(1500, 9001), (len(token_bytes) // 4 - 1, 10**9), (5, 5)]:
        chunks = rows(read_token_range(cluster, path, start, stop))
        assert b"".join(ids for _, ids in chunks) == token_bytes[4 * start : 4 * stop]


def test_task_retries_write_each_document_exactly_once(spark, tmp_path):
    docs_df = inject_task_failure(
        documents(spark, [(doc_id, "a") for doc_id in range(20)])
    )
    write_token_store(docs_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2)
    assert rows(read_token_store(spark, str(tmp_path)), "doc_id", "start") == [
        (n, 2 * n) for n in range(20)
    ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert rows(read_token_store(spark, str(tmp_path))) == []
