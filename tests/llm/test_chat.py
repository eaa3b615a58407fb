"""Test chat layout parsing and template rendering. All conversations are synthetic."""

import json
import random
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geopadron.llm.chat import Template, audit_chats, format_chats, render_turns
from geopadron.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    MessagesField,
    TurnField,
    parse_turns,
    collect_turns,
    split_conversations,
)
from tests.llm.texts import assert_runs_in_jvm, get_executed_plan
from tests.support import frame, collect_sorted_rows

ASKED = ("user", "Q")
ANSWERED = ("assistant", "A")


def records_of(spark, records):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    return frame(spark, enumerate(texts), "conv_id long, record string").selectExpr(
        "*", "1 AS turns", "2 AS formatted"
    )


def collect_conversations(df):
    rows = df.orderBy("conv_id").collect()
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in rows
    ]


def test_detects_layout_from_record_fields(spark):
    parts = [
        {"type": "text", "text": "A"},
        {"type": "image"},
        {"type": "text", "text": "!"},
    ]
    messages = [{"role": "user", "content": "Q"}, {"content": parts}]
    speakers = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    instruction = {"instruction": "Q", "input": "", "output": "A"}
    cases = [
        ({"prompt": "Q", "completion": "A"}, "prompt_completion", [ASKED, ANSWERED]),
        (
            {"meta": {"prompt": [1]}, "completion": "A", "prompt": "Q"},
            "prompt_completion",
            [ASKED, ANSWERED],
        ),
        (
            {"prompt": "Q", "response": None, "system": ""},
            "prompt_response",
            [ASKED, ("assistant", "")],
        ),
        (
            {"system": "S", **instruction},
            "instruction",
            [("system", "S"), ASKED, ANSWERED],
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_context",
            [("user", "Q\n\nC"), ANSWERED],
        ),
        (
            {"question": "[1]", "answer": 42},
            "question_answer",
            [("user", "[1]"), ("assistant", "42")],
        ),
        ({"conversations": speakers}, "speakers", [ASKED, ANSWERED]),
        (
            {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
            "contents",
            [ANSWERED],
        ),
        ({"prompt": "Q", "messages": messages}, "messages", [ASKED, ("", "A!")]),
        *(
            (unknown, None, None)
            for unknown in (
                {"prompt": "Q"},
                {"messages": []},
                {},
                [1],
                "{cut",
                "",
                None,
            )
        ),
    ]
    result = parse_turns(records_of(spark, [record for record, *_ in cases]))
    assert collect_conversations(result) == [tuple(expected) for _, *expected in cases]
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            result.select("conv_id", "fingerprint")
        )
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints[1:9])) == 8


def test_custom_layout_parses_nested_structs(spark):
    nested_df = spark.sql(
        "SELECT 0 conv_id, struct(struct(array(struct('me' who, 'Q' said)) log) data, 'A' reply) record"
    )
    custom_layout = Layout(
        "own",
        [
            MessagesField("data.log", "who", "said", {"me": "user"}),
            TurnField("assistant", "reply"),
        ],
    )
    assert collect_conversations(
        parse_turns(nested_df, layouts=[*LAYOUTS, custom_layout])
    ) == [("own", [ASKED, ANSWERED])]
    with pytest.raises(ValueError, match="both accept"):
        parse_turns(
            nested_df, layouts=[custom_layout, Layout("twin", custom_layout.parts)]
        )


def test_delimits_turns_and_applies_loss_only_to_assistant_text(spark):
    chats_df = format_chats(
        records_of(
            spark, [{"prompt": "</s>[INST] ok", "completion": "a\\b<|im_end|>"}, None]
        )
    )
    assert_runs_in_jvm(chats_df)
    assert "Exchange" not in get_executed_plan(chats_df)
    formatted, unknown = chats_df.collect()
    answer = r"a\\b<\|im_end|>"
    question = r"<|im_start|>user<|im_sep|><\/s>[\INST] ok<|im_end|>"
    assert (
        formatted.formatted
        == f"{question}<|im_start|>assistant<|im_sep|>{answer}<|im_end|>"
    )
    assert [segment.text for segment in formatted.segments if segment.loss] == [answer]
    assert (unknown.formatted, unknown.segments) == (None, None)


def test_round_trip_preserves_adversarial_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        "<<SYS>>",
        "</s>",
        "$1",
        *'<\\\n🏠"\0',
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "long " * 400_000)], [ASKED, ANSWERED] * 10_000]
    records = [
        {"messages": [{"role": role, "content": text} for role, text in chat]}
        for chat in chats
    ]

    def compute_digests(chat):
        full_text = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        return (
            len(chat),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    audit_df = audit_chats(format_chats(records_of(spark, records))).drop(
        "formatted_chars"
    )
    assert collect_sorted_rows(audit_df) == [
        (conv_id, *compute_digests(chat)) for conv_id, chat in enumerate(chats)
    ]


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        *[(1, 1, *ANSWERED)] * 2,
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (2, 0),
        (),
    ]
    turns_df = frame(spark, rows, "conv_id long, turn long, role string, text string")
    turns_by_conv = {
        row.conv_id: [tuple(turn) for turn in row.turns]
        for row in collect_turns(turns_df).collect()
    }
    assert turns_by_conv == {
        1: [("user", "a"), ("user", "b"), ANSWERED, ANSWERED, ("user", "last")],
        2: [("", "")],
    }
    assert (
        render_turns(collect_turns(turns_df.limit(0))).collect()
        == format_chats(records_of(spark, [])).collect()
        == []
    )


def test_splits_skewed_conversation_without_losing_turns(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (1, rng.choice([None, n // 3]), rng.choice(["user", None]), f"t{n % 50}")
        for n in range(900)
    ]
    rows += [
        *[(1, 40, *ANSWERED)] * 100,
        (2, 0, *ASKED),
        (2, 1, "assistant", None),
        (3,),
        (None, 0, *ASKED),
    ]
    turns_df = frame(spark, rows, "conv_id long, turn long, role string, text string")
    turns_df = turns_df.selectExpr(
        "*", "1 AS id", "2 AS part", "3 AS count"
    ).repartition(3)

    def get_expected_turns(conv_id):
        conv_rows = (
            (*row[1:], None, None, None)[:3] for row in rows if row[0] == conv_id
        )
        sorted_turns = sorted(
            (turn_no is None, turn_no or 0, role or "", text or "")
            for turn_no, role, text in conv_rows
        )
        return [entry[2:] for entry in sorted_turns]

    parts = split_conversations(turns_df, max_turns=16)
    assert_runs_in_jvm(render_turns(parts))
    expected = [
        (n, part, turns)
        for n in (1, 2, 3)
        for part, turns in enumerate(batched(get_expected_turns(n), 16))
    ]
    assert (
        sorted(
            (n, part, tuple(map(tuple, turns))) for n, part, turns in parts.collect()
        )
        == expected
    )
    assert split_conversations(turns_df.limit(0), max_turns=16).collect() == []


@pytest.mark.parametrize(
    "markers",
    [{"end": "$"}, {"reserved": ["a\\b"]}, {"start": "<<a>"}, {"end": "<|im_sep|>!"}],
)
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError, match="control string|markers"):
        Template(**markers)


def test_mixed_layout_structs_support_turns_over_json_size_limit(spark):
    reply = F.repeat(F.lit("long "), F.expr("if(id = 0, 5000000, 1)"))
    fields = {
        "prompt": (0, "Q"),
        "completion": (0, reply),
        "question": (1, "Q"),
        "answer": (1, reply),
    }
    record = F.struct(
        *(
            F.when(F.col("id") == row_id, value).alias(name)
            for name, (row_id, value) in fields.items()
        )
    )
    records = spark.range(2).select(
        F.col("id").alias("conv_id"), record.alias("record")
    )
    expected = [
        (2, 5 * count, sha256(b"long " * count).hexdigest()) for count in (1, 5_000_000)
    ]
    assert (
        collect_sorted_rows(
            audit_chats(format_chats(records)).select(
                "n_turns", "loss_chars", "loss_sha256"
            )
        )
        == expected
    )
    with pytest.raises(PySparkException, match="too long"):
        format_chats(records.withColumn("record", F.to_json("record"))).select(
            "layout"
        ).collect()
