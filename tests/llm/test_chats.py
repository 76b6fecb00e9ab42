"""Tests for chat normalization and formatting. All chat turns are synthetic test data."""

import json
import random

from pyspark.sql import functions as F

from shelfscout.llm.chat_layouts import LAYOUTS, FieldTurn, with_canonical_turns
from shelfscout.llm.chat_template import format_chats, parse_turns, extract_loss_texts
from tests.llm.conftest import assert_same_rows, with_conflicting_columns

SAMPLE_CONVERSATION = [("user", "hi"), ("assistant", "hello")]


def records(spark, bodies):
    rows = [(json.dumps(body) if isinstance(body, dict) else body,) for body in bodies]
    return spark.createDataFrame(rows, "body string")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_each_layout_to_canonical_turns(spark):
    speakers = [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "hello"}]
    posts = [
        {"author": {"role": role}, "body": {"text": text}}
        for role, text in SAMPLE_CONVERSATION
    ]
    parts = [
        {"type": "text", "text": "h"},
        {"type": "image"},
        {"type": "text", "text": "i"},
    ]
    turns_with_system = [("system", "be brief"), *SAMPLE_CONVERSATION]
    cases = [
        (messages(SAMPLE_CONVERSATION), "messages", SAMPLE_CONVERSATION),
        (messages(SAMPLE_CONVERSATION), "messages", SAMPLE_CONVERSATION),
        (messages([(None, None)]), "messages", [("", "")]),
        (messages([("user", parts)]), "message_parts", SAMPLE_CONVERSATION[:1]),
        (
            messages([("system", "be brief"), ("user", parts), ("assistant", "hello")]),
            "mixed_messages",
            turns_with_system,
        ),
        (
            messages(
                [("user", parts), ("assistant", None), ("tool", json.dumps(parts))]
            ),
            "mixed_messages",
            [("user", "hi"), ("assistant", ""), ("tool", json.dumps(parts))],
        ),
        (
            {"conversations": speakers, "system": "be brief"},
            "speakers",
            turns_with_system,
        ),
        (
            {"thread": {"posts": posts}, "meta": {"votes": [1]}},
            "thread",
            SAMPLE_CONVERSATION,
        ),
        ({"instruction": "hi", "output": "hello"}, "instruction", SAMPLE_CONVERSATION),
        (
            {"instruction": "add", "input": "1 1", "output": 2},
            "instruction",
            [("user", "add\n\n1 1"), ("assistant", "2")],
        ),
        (
            {"prompt": "hi", "completion": "hello", "system": None},
            "prompt",
            SAMPLE_CONVERSATION,
        ),
        (
            {"prompt": "hi", "completion": "hello", "question": "", "answer": ""},
            "prompt",
            SAMPLE_CONVERSATION,
        ),
        ({"question": "hi", "answer": "hello"}, "question", SAMPLE_CONVERSATION),
        ({"messages[].role": "user", "messages[].content": "hi"}, None, None),
        *(
            (body, None, None)
            for body in ({"prompt": "hi"}, None, "", "{", "[" * 9000, "7")
        ),
    ]
    input_df = with_conflicting_columns(
        records(spark, [c[0] for c in cases]), ["paths", "layout", "row"]
    )
    result_df = with_canonical_turns(input_df).select("layout", "turns", "paths")
    assert_same_rows(
        result_df, [(layout, turns, "clash") for _, layout, turns in cases]
    )


def test_fingerprint_depends_only_on_field_paths_and_selects_custom_layout(spark):
    bodies = [
        {"q": {"t": "hi"}, "a": "hello"},
        {"a": "", "q": {"t": ""}},
        {"q": "hi", "a": ""},
    ]
    layouts = {
        **LAYOUTS,
        "quiz": (FieldTurn("user", "q.t"), FieldTurn("assistant", "a")),
    }
    nested, reordered, flat = with_canonical_turns(
        records(spark, bodies), layouts
    ).collect()
    assert nested.fingerprint == reordered.fingerprint != flat.fingerprint
    assert (nested.layout, nested.turns, flat.layout) == (
        "quiz",
        SAMPLE_CONVERSATION,
        None,
    )


def test_applies_chat_template_and_loss_mask(spark):
    turns = [("user", "😀"), ("assistant", "a<|im_end|>\\b")]
    chat, unknown = format_chats(records(spark, [messages(turns), "{}"])).collect()
    assert chat.formatted == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na<\\|im_end|>\\b<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "a<\\|im_end|>\\b"
    ]
    assert (unknown.formatted, unknown.loss_spans) == (None, None)


def test_arbitrary_turns_round_trip_without_special_token_injection(spark):
    rng = random.Random(4)
    fragments = ("<|im_start|>", "<|im_end|>\n", "assistant", *"<|>\\\n $+%😀\ufeff")

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    chats += [SAMPLE_CONVERSATION * 10_000, [("assistant", "é<|" * 300_000)]]
    formatted = F.col("formatted")
    parsed_df = format_chats(records(spark, map(messages, chats))).select(
        parse_turns(formatted),
        extract_loss_texts(formatted, F.col("loss_spans")),
        F.regexp_count(formatted, F.lit(r"<\|")),
    )
    assert_same_rows(
        parsed_df,
        [
            (turns, [t for role, t in turns if role == "assistant"], 2 * len(turns))
            for turns in chats
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(records(spark, [])).collect() == []
