"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import re
from random import Random

from pyspark.sql.functions import array_join, col, lit, size

from adgauge.llm.chat_layouts import (
    LAYOUTS,
    TurnField,
    ChatLayout,
    MessageList,
    extract_canonical_turns,
    collect_turns,
    build_layout_catalogue,
)
from adgauge.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from adgauge.session import create_local_df
from tests.llm.corpus import LONG_TEXT, collect_multiset
from tests.plans import get_physical_plan

CHAT_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records(spark, payloads):
    rows = [
        (n, json.dumps(item) if isinstance(item, dict) else item)
        for n, item in enumerate(payloads)
    ]
    conflicting_columns = dict.fromkeys(
        ["layout", "fingerprint", "turns", "paths"], lit("clash")
    )
    return create_local_df(spark, rows, "conv_id bigint, record string").withColumns(
        conflicting_columns
    )


def convert_and_collect(spark, payloads, layouts=LAYOUTS):
    rows = (
        extract_canonical_turns(make_records(spark, payloads), layouts)
        .orderBy("conv_id")
        .collect()
    )
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in rows
    ]


def test_extracts_canonical_turns_from_every_layout(spark):
    parts = [
        {"type": "text", "text": "one"},
        {"type": "image"},
        {"type": "text", "text": "two"},
    ]
    edge_case_messages = [{"role": "tool", "content": parts}, {"role": None}]
    cases = [
        ({"prompt": "Q", "completion": "A", "meta": {"tags": [1]}}, "prompt", EXCHANGE),
        (
            {"completion": None, "prompt": 7, "system": None},
            "prompt",
            [("user", "7"), ("assistant", "")],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "system": ""},
            "instruction",
            [("system", ""), *EXCHANGE],
        ),
        (
            {"instruction": "Do", "input": "it", "output": "A"},
            "instruction",
            [("user", "Do\n\nit"), EXCHANGE[1]],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"messages": edge_case_messages},
            "messages",
            [("tool", "one\n\ntwo"), ("", "")],
        ),
        (
            {"messages": [{"role": "user", "content": "[1]"}], "prompt": "x"},
            "messages",
            [("user", "[1]")],
        ),
        ({"messages": {"role": "not a list"}}, None, None),
        ({"messages": []}, None, None),
        ("{not json", None, None),
        (None, None, None),
    ]
    assert convert_and_collect(spark, [case[0] for case in cases]) == [
        case[1:] for case in cases
    ]


def test_supports_declarative_custom_layout(spark):
    parts = (
        TurnField("system", (".ticket.topic",)),
        MessageList(".ticket.log[]", ".by.kind", (".body",), {"staff": "bot"}),
    )
    record = {"ticket": {"topic": "T", "log": [{"by": {"kind": "staff"}, "body": "B"}]}}
    layouts = [ChatLayout("ticket", (".ticket.log[].by.kind",), parts)]
    assert convert_and_collect(spark, [record], layouts) == [
        ("ticket", [("system", "T"), ("bot", "B")])
    ]


def test_fingerprints_depend_only_on_json_paths(spark):
    message = {"role": "user", "content": "x"}
    payloads = [
        {"messages": [message]},
        {"messages": [{"content": "", "role": "tool"}, message]},
        {"a": {"b": [1]}},
    ]
    catalogue = build_layout_catalogue(make_records(spark, payloads)).withColumn(
        "paths", array_join("paths", " ")
    )
    assert collect_multiset(catalogue, "paths", "n_records", "layout") == {
        (".messages[].content .messages[].role", 2, "messages"): 1,
        (".a.b[]", 1, None): 1,
    }


def test_collect_turns_orders_edge_case_rows_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    turns = create_local_df(
        spark,
        [*rows, (None, 0, "user", "x")],
        "conv_id long, turn long, role string, text string",
    )
    turns = turns.withColumns({"turns": lit(1), "part": lit(1)})
    assert {
        row.conv_id: [tuple(turn) for turn in row.turns]
        for row in collect_turns(turns).collect()
    } == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "x")],
    }
    parts = collect_turns(turns.where("conv_id = 1"), turns_per_part=2).withColumn(
        "size", size("turns")
    )
    assert collect_multiset(parts, "part", "size") == {
        (0, 3): 1,
        (1, 1): 1,
        (None, 1): 1,
    }


def test_template_delimits_turns_and_limits_loss_to_assistant_text(spark):
    chats = create_local_df(
        spark, [(1, [("user", "</s>[INST] ok"), ("assistant", "a & b")])], CHAT_SCHEMA
    )
    (row,) = format_chats(chats).collect()
    user_turn = "<|im_start|>user\n&#60;/s>&#91;INST] ok<|im_end|>\n"
    assert row.formatted == user_turn + "<|im_start|>assistant\na & b<|im_end|>\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["a & b"]


def test_adversarial_and_long_turns_round_trip(spark):
    random = Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "<|im_end|>\n",
        "<|im_start|>",
        "&",
        "#60;",
        "&#38;",
        "&#10;",
        "<",
        "\n",
        "😀",
        "\\",
    ]

    def make_adversarial_text() -> str:
        return "".join(random.choices(fragments, k=random.randint(0, 6)))

    chats = [
        [
            (
                random.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 6)
        ]
        for n in range(500)
    ]
    chats += [[("assistant", LONG_TEXT)], EXCHANGE * 10_000]
    payloads = [
        {"messages": [{"role": role, "content": text} for role, text in chat]}
        for chat in chats
        if chat
    ]
    formatted = format_chats(extract_canonical_turns(make_records(spark, payloads)))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(formatted))
    decoded_columns = {
        "parsed": parse_turns(col("formatted")),
        "learned": extract_loss_text(col("segments")),
    }
    for row, chat in zip(
        sorted(formatted.withColumns(decoded_columns).collect()),
        filter(None, chats),
        strict=True,
    ):
        assert [tuple(turn) for turn in row.parsed] == chat
        assert row.learned == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert (
            row.formatted.count("<|") == 2 * len(chat) and "[INST]" not in row.formatted
        )


def test_null_and_empty_chats(spark):
    chats = create_local_df(
        spark,
        [(1, None), (2, []), (None, [(None, None)]), (None, [(None, None)])],
        CHAT_SCHEMA,
    )
    formatted = format_chats(
        chats.withColumns({"formatted": lit(0), "segments": lit(0)})
    )
    assert collect_multiset(formatted, "conv_id", "formatted") == {
        (1, None): 1,
        (2, ""): 1,
        (None, "<|im_start|>\n<|im_end|>\n"): 2,
    }
    assert format_chats(extract_canonical_turns(make_records(spark, []))).count() == 0
