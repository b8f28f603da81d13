"""Test turn ordering, escaping and loss masking. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallyspan.llm.chat import ChatTemplate, format_conversations
from tests.helpers import multiset, make_df, rows
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def test_loss_applies_only_to_assistant_text(spark, capsys):
    turns = make_df(
        spark, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "</turn>")], TURN_SCHEMA
    )
    formatted = format_conversations(turns)
    (row,) = formatted.collect()
    assert row.formatted == "<turn>user\n<\\/turn></turn><turn>assistant\na\\\\b</turn>"
    assert [segment.text for segment in row.segments if segment.loss] == ["a\\\\b"]
    (row,) = format_conversations(turns, ChatTemplate(loss_on_turn_end=True)).collect()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a\\\\b",
        "</turn>",
    ]
    formatted.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_state_machine_accepts_only_alternating_turns_across_parts(spark):
    sequences = ["".join(seq) for n in range(1, 6) for seq in product(ROLES, repeat=n)]
    turns = [
        (n, i, ROLES[role], "")
        for n, seq in enumerate(sequences)
        for i, role in enumerate(seq)
    ]
    formatted = format_conversations(
        make_df(spark, turns[::-1], TURN_SCHEMA), turns_per_part=2
    )
    assert set(rows(formatted, "conv_id", "is_valid")) == {
        (n, bool(re.fullmatch("s?(ua)+", seq))) for n, seq in enumerate(sequences)
    }
    assert formatted.agg(F.max(size("segments"))).first()[0] == 6


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", ": ", "<|im_end|>\n", reserved=("###", "$0")),
    ],
)
def test_escaping_round_trips_and_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [*template.control_strings, *"\\\\\n\r<#/: é%+🙂", "turn>", "|im_end|>"]
    messages = [
        tuple("".join(rng.choices(fragments, k=n % k)) for k in (3, 9))
        for n in range(600)
    ]
    messages.append(("assistant", "\\</turn>" * 200_000))
    turns = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA
    )
    parts = format_conversations(turns, template).orderBy("part")
    parsed = parts.select("segments", template.read_turns(col("formatted"))).collect()
    assert [turn for _, turns in parsed for turn in turns] == messages
    texts = [segment.text for segments, _ in parsed for segment in segments[1::3]]
    assert not any(
        control in text for control in template.control_strings for text in texts
    )


def test_ordering_is_deterministic_with_nulls_ties_and_duplicates(spark):
    records = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    parts = format_conversations(
        with_conflicting_columns(make_df(spark, records, TURN_SCHEMA))
    ).orderBy("part")
    assert [row.formatted for row in parts.collect()] == [
        "<turn>user\na</turn>" * 2 + "<turn>user\nb</turn>",
        "<turn>\n</turn>",
    ]
    assert rows(parts, "conv_id", "final_state") == multiset(
        *[(None, "out_of_order")] * 2
    )
    assert format_conversations(make_df(spark, [], TURN_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [
        {"turn_end": "###"},
        {"turn_start": "<"},
        {"reserved": ("a\\",)},
        {"role_end": "x"},
    ],
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
