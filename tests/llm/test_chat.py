"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import sort_rows, with_conflicting_columns
from wearline.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    GrammarError,
    audit_chats,
    format_chats,
)
from wearline.sources.tables import create_small_dataframe

FRAGMENTS = [
    *"\\#\né]~",
    "### ",
    "### User: ",
    "</turn>",
    "</turn>\n",
    "</",
    "turn>",
    "<|a|>",
    "<|z|>",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "User"]) | tricky_texts, tricky_texts
        ),
        max_size=4,
    ),
    st.sampled_from([DEFAULT_TEMPLATE, ChatTemplate("<|a|>", "<|z|>", "~")]),
)
def test_render_parse_round_trip(turns, template):
    assert [turn[:2] for turn in template.parse(template.render(turns)[0])] == turns


@pytest.mark.parametrize(
    ("text", "content"),
    [
        (r"C:\temp # 1", r"C:\temp # 1"),
        (r"C:\temp </turn>", r"C:\temp \</turn>"),
        ("\\### A", "\\\\\\### A"),
    ],
)
def test_render_uses_minimal_escaping(text, content):
    assert (
        DEFAULT_TEMPLATE.render([("user", text)])[0] == f"### User: {content}</turn>\n"
    )


@pytest.mark.parametrize(
    "broken",
    ["hello", "### User: hi", "### User: a ### User: b</turn>\n", "### User: </turn>x"],
)
def test_parse_rejects_malformed_conversations(broken):
    with pytest.raises(GrammarError):
        DEFAULT_TEMPLATE.parse(broken)


@pytest.mark.parametrize("options", [{}, {"part_turns": 3, "part_chars": 20}])
def test_digests_match_source_regardless_of_chunking(spark, options):
    ordered_turns = {
        1: [
            (-4, "system", "s"),
            (0, "user", "### Assistant: 😀"),
            (1, "assistant", "\\</turn>\n"),
            (None, "user", "z"),
        ],
        2: [
            (0, None, None),
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
        ],
        3: [
            (i, ["user", "assistant"][i % 2], f"turn {i} " * (50_000 if i == 7 else 2))
            for i in range(30)
        ],
        None: [(0, "critic", "")],
    }
    formatted_df = format_chats(
        create_turns_df(
            spark, [(c, *t) for c in ordered_turns for t in ordered_turns[c][::-1]]
        ),
        **options,
    )
    expected = []
    for conv_id, rows in ordered_turns.items():
        turns = [(role or "", text or "") for _, role, text in rows]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        source = "".join(f"{role}\n{text}\n" for role, text in turns)
        rendered = DEFAULT_TEMPLATE.render(turns)[0]
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(source),
                len(assistant_text),
                sha256(assistant_text),
                len(rendered),
            )
        )
    assert sort_rows(audit_chats(formatted_df).collect()) == sort_rows(expected)
    assert (formatted_df.filter("conv_id = 3").count() > 1) == bool(options)


def test_empty_input_returns_no_conversations(spark):
    assert audit_chats(format_chats(create_turns_df(spark, []))).isEmpty()
