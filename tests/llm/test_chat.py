"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm.chat import (
    format_conversations,
    locate_turns,
    compute_conversation_digests,
)
from jobmart.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from tests import support
from tests.support import collect_dicts, make_df, collect_tuples

COLUMNS = {
    "conv_id": "bigint",
    "turn": "int",
    "role": "string",
    "text": "string",
    "block": "int",
    "formatted": "int",
}
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCTION_TEMPLATE.controls, *"\\<[]>/s\n", "INST", "user"])
).map("".join)


def table(spark, rows):
    return make_df(spark, COLUMNS, [dict(zip(COLUMNS, row)) for row in rows])


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


def test_formats_markers_escapes_and_spans(spark):
    rows = [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "[INST]\\")]
    assert collect_dicts(format_conversations(table(spark, rows))) == [
        {
            "conv_id": 1,
            "part_no": 0,
            "n_parts": 1,
            "formatted": r"<s>[INST][\INST]\\[/INST][ANSWER]😀<\/s></s>",
            "turn_spans": [{"start": 0, "end": 25}, {"start": 25, "end": 43}],
            "loss_spans": [{"start": 33, "end": 39}],
            "rewrites_history": False,
        }
    ]


def test_edge_case_rows_round_trip(spark):
    long_text = "s</s>" * 300_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "tie"),
        (1, 2, "assistant", "s"),
        (1, 2, "assistant", "s"),
        (1, 0, None, None),
        (1, -1, "tool[/ROLE]", "x"),
        (2, 0, "assistant", long_text),
        (3, 0, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    first_conversation = [
        ("tool[/ROLE]", "x"),
        ("", ""),
        *[("assistant", "s")] * 2,
        ("user", "tie"),
        ("assistant", "last"),
    ]
    actual = collect_tuples(
        compute_conversation_digests(format_conversations(table(spark, rows)))
    )
    expected = [
        expected_digests(1, first_conversation),
        expected_digests(2, [("assistant", long_text)]),
        expected_digests(3, [("assistant", "")]),
    ]
    assert [row[:5] for row in actual] == expected


def test_splits_long_conversations_into_bounded_parts_without_data_loss(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)] + [
        (2, 0, "user", "again")
    ] * 100
    formatted = format_conversations(table(spark, rows), turns_per_part=30)
    parts = collect_tuples(
        formatted.selectExpr("conv_id", "part_no", "n_parts", "size(turn_spans)")
    )
    assert parts[:34] == [(1, i, 34, 30) for i in range(33)] + [(1, 33, 34, 10)]
    assert parts[34:] == [(2, i, 4, 30) for i in range(3)] + [(2, 3, 4, 10)]
    expected = [
        expected_digests(1, turns),
        expected_digests(2, [("user", "again")] * 100),
    ]
    assert [
        row[:5] for row in collect_tuples(compute_conversation_digests(formatted))
    ] == expected


def test_fills_parts_with_sparse_duplicate_or_null_turn_numbers(spark):
    turns = [
        ("assistant", f"turn {i:03}")
        for i in range(40)
        for _ in range(1 + 70 * (i == 7))
    ]
    numberings = {1: lambda i: 1000 * i, 2: lambda i: 5, 3: lambda i: None}
    rows = [
        (conv_id, get_turn_number(i), *turn)
        for conv_id, get_turn_number in numberings.items()
        for i, turn in enumerate(turns)
    ]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted = format_conversations(table(spark, rows[::-1]), turns_per_part=30)
    parts = collect_tuples(
        formatted.selectExpr("conv_id", "part_no", "n_parts", "size(turn_spans)")
    )
    assert parts == [
        (conv_id, i, 4, size)
        for conv_id in numberings
        for i, size in enumerate((30, 30, 30, 20))
    ]
    assert [
        row[:5] for row in collect_tuples(compute_conversation_digests(formatted))
    ] == [expected_digests(conv_id, turns) for conv_id in numberings]


def test_short_conversation_is_single_part_regardless_of_turn_numbers(spark):
    rows = [(1, -1, "user", "a"), (1, 1000, "assistant", "b"), (1, None, "user", "c")]
    formatted = format_conversations(table(spark, rows))
    assert collect_tuples(formatted, "n_parts", "formatted") == [
        (1, "<s>[INST]a[/INST][ANSWER]b</s>[INST]c[/INST]")
    ]


def test_detects_template_that_strips_earlier_reasoning():
    def render(turns):
        visible_texts = [text.rpartition("|")[2] for _, text in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(
            f"<{role}>{text};" for (role, _), text in zip(turns, visible_texts)
        )

    turns = [
        Turn("u", "u"),
        Turn("a", "hmm|yes"),
        Turn("u", "why"),
        Turn("a", "well|so"),
    ]
    rendered, turn_spans, text_spans, rewrites_history = locate_turns(
        ChatTemplate(render), turns
    )
    assert rewrites_history and not locate_turns(ChatTemplate(render), turns[:2])[3]
    assert [rendered[start:end] for start, end in text_spans] == [
        "u",
        "yes",
        "why",
        "well|so",
    ]
    assert "".join(rendered[start:end] for start, end in turn_spans) == rendered


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1, max_size=4))
def test_turns_round_trip_through_escaping_rendering_and_parsing(turns):
    template = INSTRUCTION_TEMPLATE
    rendered, _, text_spans, _ = locate_turns(
        template, [Turn(*map(template.escape, turn)) for turn in turns]
    )
    assert [
        tuple(map(template.unescape, turn)) for turn in template.parse(rendered)
    ] == turns
    assert [template.unescape(rendered[start:end]) for start, end in text_spans] == [
        text for _, text in turns
    ]


def test_empty_input(spark):
    assert (
        collect_tuples(
            compute_conversation_digests(format_conversations(table(spark, [])))
        )
        == []
    )
