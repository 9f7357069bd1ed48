"""Round-trip tests for chat windows. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from puddlecast.llm import chat
from puddlecast.llm.chat import (
    WindowBudget,
    audit_windows,
    build_chat_windows,
    escape,
    parse_turns,
    unescape,
)
from puddlecast.llm.queries import BYTE_TOKENIZER, TABLES
from puddlecast.llm.tokens import resolve_tokenizer_path
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    with_colliding_columns,
)

CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|"]
BUDGET = WindowBudget(tokens=200, history_tokens=80, history_turns=2)


def windows_of(spark, turns, budget=BUDGET, **kwargs):
    turns_df = with_colliding_columns(
        create_small_dataframe(spark, turns, TABLES["conversations"])
    )
    return build_chat_windows(
        turns_df, resolve_tokenizer_path(BYTE_TOKENIZER), budget, **kwargs
    )


def make_long_conversation():
    turns = [
        (1, n, ["assistant", "user"][n % 2], generate_text(n, 3 + n % 11))
        for n in range(1, 100)
    ]
    return [(1, 0, "system", "Be brief."), *turns]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*CONTROL_TOKENS, *"<[\\\\/|s>\n", "INST]", "s>"])).map(
        "".join
    )
)
def test_escape_round_trips_and_leaves_no_control_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in CONTROL_TOKENS)


@pytest.mark.parametrize("section_turns", [1024, 10])
def test_windows_fit_budget_repeat_context_and_train_on_each_response_once(
    cluster, section_turns
):
    turns = [turn[2:] for turn in make_long_conversation()]
    position = 0
    history_lengths = set()
    for window in (
        windows_of(cluster, make_long_conversation(), section_turns=section_turns)
        .orderBy("first_turn")
        .collect()
    ):
        window_turns = parse_turns(window.text)
        context_turns, new_turns = (
            window_turns[: window.n_repeated],
            window_turns[window.n_repeated :],
        )
        assert (
            window.n_tokens
            == len(reference_token_ids(window.text, BYTE_TOKENIZER))
            <= BUDGET.tokens
        )
        assert (
            window.first_turn == position
            and new_turns == turns[position : position + len(new_turns)]
        )
        if position:
            history_lengths.add(len(context_turns) - 1)
            assert context_turns == [
                turns[0],
                *turns[position - len(context_turns) + 1 : position],
            ]
        targets = [window.text[start:stop] for start, stop in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        position += len(new_turns)
    assert position == len(turns) and history_lengths == {1, 2}


def test_edge_case_conversations_round_trip(cluster):
    roles = ["user", "assistant", None, "system", "a|>\n%41", "assistant"]
    texts = [*EDGE_CASE_TEXTS, *CONTROL_TOKENS, "<", "x</s>\n<|user|>\n"]
    turns = [(2, i // 2, roles[i % 6], text) for i, text in enumerate(texts)]
    turns += [
        (2, None, "user", "last"),
        *[(None, 0, "assistant", "twice")] * 2,
        *[(3, 5, "assistant", "same")] * 40,
    ]
    turns += [(4, 0, "system", "alone"), *make_long_conversation()]
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in turns:
        by_conversation[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, conv_turns in by_conversation.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(part.encode()).hexdigest() for part in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    windows_df = windows_of(
        cluster, random.Random(1).sample(turns, len(turns)), section_turns=8
    )
    assert_same_rows([row[:5] for row in audit_windows(windows_df).collect()], expected)


def test_audit_is_independent_of_row_order_and_partitioning(spark):
    turns = [
        *make_long_conversation(),
        *((n, 0, "assistant", generate_text(n, 5)) for n in range(2, 9)),
    ]
    windows_df = windows_of(spark, turns)
    expected = rows(audit_windows(windows_df))
    assert [n_turns for _, n_turns, *_ in expected] == [100, *[1] * 7]
    reversed_df = windows_df.coalesce(1).sortWithinPartitions(
        "conv_id", "first_turn", ascending=False
    )
    for reordered_df in (
        windows_df.repartition(5).sortWithinPartitions("conv_id", "first_turn"),
        reversed_df,
    ):
        assert rows(audit_windows(reordered_df)) == expected


def test_audit_shuffles_text_only_for_incomplete_or_oversized_conversations(
    spark, monkeypatch
):
    def get_shuffled_texts(windows):
        return [
            text
            for batch in chat._audit_map_side(windows.to_batches())
            for text in batch["text"].to_pylist()
        ]

    all_windows = windows_of(spark, make_long_conversation()).toArrow()
    assert get_shuffled_texts(all_windows) == [""]
    assert get_shuffled_texts(all_windows[1:]) == all_windows["text"].to_pylist()[1:]
    monkeypatch.setattr(chat, "SLICE_BYTES", 2000)
    assert get_shuffled_texts(all_windows) == all_windows["text"].to_pylist()


def test_over_budget_turn_gets_its_own_untruncated_window(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", generate_text(1, 30_000)),
        (1, 2, "user", "Well."),
    ]
    windows = rows(windows_of(spark, turns), "first_turn", "over_budget", "text")
    assert [(over_budget, parse_turns(text)) for _, over_budget, text in windows] == [
        (False, [turns[0][2:]]),
        (True, [turns[1][2:]]),
        (False, [turns[0][2:], turns[2][2:]]),
    ]


def test_empty_input_returns_no_windows(spark):
    assert rows(audit_windows(windows_of(spark, []))) == []
