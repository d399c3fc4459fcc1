"""Tests for chat formatting. All turns are synthetic, including the adversarial ones."""

import random

import pytest
from pyspark.sql import functions as F

from hourcast.llm import chat
from hourcast.llm.chat import CHATML, INSTRUCTION, RoleMarkers, ChatTemplate
from tests.llm.dialogues import EDGE_CASE_TURNS, group_sorted_turns, create_turns_df
from tests.support import get_executed_plan

# With this template, text ending in a newline can also collide with the adjacent marker.
PLAIN_TEMPLATE = ChatTemplate(
    "",
    (RoleMarkers("user", "Q: ", "\n\n"), RoleMarkers(None, "* ", "\n\n")),
    separator=">",
)

_FRAGMENTS = [
    *"<[]>/s&#;\n\\ $é🙂",
    "&#60;",
    "&#38;",
    "&#10;",
    "INST]",
    "Q:",
    "|im_end|>",
]


def generate_adversarial_turns(template):
    rng = random.Random(0)
    fragments = _FRAGMENTS + template.markers

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system"]
    return [
        (
            i // 5,
            i % 5,
            rng.choice([*roles, generate_random_text()]),
            generate_random_text(),
        )
        for i in range(2000)
    ]


def parse_formatted_output(output_df, template):
    formatted_col = F.col("formatted")
    return output_df.withColumns(
        {
            "turns": chat.parse_conversation(formatted_col, template),
            "masked": chat.extract_loss_texts(
                formatted_col, F.col("loss_spans"), template
            ),
        }
    ).orderBy("part")


@pytest.mark.parametrize("template", [INSTRUCTION, CHATML, PLAIN_TEMPLATE])
def test_conversations_round_trip_without_marker_injection(spark, template):
    rows = generate_adversarial_turns(template) + EDGE_CASE_TURNS
    output_df = chat.format_conversations(create_turns_df(spark, rows), template)
    actual = parse_formatted_output(output_df, template).collect()
    expected = group_sorted_turns(rows)
    assert len(actual) == len(expected)
    closing_markers = {markers.closing for markers in template.frames}
    for row in actual:
        turns = [(role, text) for _, role, text in expected[row.conv_id]]
        assert list(map(tuple, row.turns)) == turns
        assert row.masked == [text for role, text in turns if role == "assistant"]
        assert sum(map(row.formatted.count, closing_markers)) == len(turns)


def test_turns_are_minimally_escaped(spark):
    texts = ["a < b & [c]", "end</s> & <b>", "&#60; </s> <b>", "fine"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    (row,) = chat.format_conversations(create_turns_df(spark, rows)).collect()
    assert row.formatted == (
        "<s>[INST]a < b & [c][/INST]end&#60;/s> & <b></s>"
        "[INST]&#38;#60; &#60;/s> &#60;b>[/INST]fine</s>"
    )
    assert [row.formatted[slice(*span)] for span in row.loss_spans] == [
        "end&#60;/s> & <b>",
        "fine",
    ]
    assert row.n_escaped == 2


def test_malformed_text_parses_to_null(spark):
    texts = [
        "<s>",
        "<s>a</s>",
        "a</s>",
        "<s>a",
        "<s>[INST]a</s>",
        "<s>a</s><s>",
        "",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = [
        row[0] for row in df.select(chat.parse_conversation(F.col("text"))).collect()
    ]
    assert parsed == [[], [("assistant", "a")], *[None] * 6]


def test_oversized_conversation_is_split_into_independently_parseable_parts(
    spark, plans
):
    rows = [
        (7, i // 100, "assistant", f"</s> {i % 40}") for i in range(600)
    ] + EDGE_CASE_TURNS
    output_df = chat.format_conversations(create_turns_df(spark, rows), part_bytes=8000)
    parts = parse_formatted_output(output_df, INSTRUCTION).collect()
    assert max(len(row.turns) for row in parts) <= 30
    assert {row.conv_id for row in parts if not row.is_whole} == {7, 902}
    for conv_id, turns in group_sorted_turns(rows).items():
        reassembled = [
            tuple(turn) for row in parts if row.conv_id == conv_id for turn in row.turns
        ]
        assert reassembled == [(role, text) for _, role, text in turns]
    assert not any(
        "Arrow" in plan or "Python" in plan
        for plan in [*plans, get_executed_plan(output_df)]
    )


@pytest.mark.parametrize(
    "frames",
    [
        (RoleMarkers("user", "<u>", "</u>"),),
        (RoleMarkers("user", "<t>", "</u>"), RoleMarkers(None, "<t>", "</t>")),
        (RoleMarkers(None, "<t>", "<t>>"),),
        (RoleMarkers(None, "### ", "</t>"),),
        (RoleMarkers(None, "<t>", "\n\n"),),
    ],
)
def test_rejects_ambiguous_templates(frames):
    with pytest.raises(ValueError):
        ChatTemplate("", frames)


def test_handles_empty_input(spark):
    assert chat.format_conversations(create_turns_df(spark, [])).collect() == []
