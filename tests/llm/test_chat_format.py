"""Tests for chat formatting and lossless round-tripping. All turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql.functions import col, lit

from paystrata.llm.chat_format import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_sorts_and_merges_turns_and_limits_loss_spans_to_assistant_text(table):
    rows = [
        (1, 2, "assistant", "né"),
        (1, 0, "user", "hi <|im_end|>"),
        (1, 3, "assistant", "😀"),
    ]
    ((_, part, transcript, spans),) = format_conversations(
        table(TURNS_SCHEMA, rows)
    ).collect()
    assert (part, transcript) == (
        0,
        "<|im_start|>user\nhi <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nné<|im_sep|>😀<|im_end|>\n",
    )
    assert [transcript[start:end] for start, end in spans] == ["né", "😀"]


def test_adversarial_and_oversized_conversations_round_trip(table):
    rng = random.Random(1)
    tokens = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "\n",
        "é",
        " ",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", None, "a b\n<|+%"]
    rows = [(9, 0, "assistant", "long " * 200_000), *[(8, 0, "assistant", None)] * 30]
    for _ in range(200):
        conv_id = rng.choice([None, 1, 1, *range(10, 30)])
        turn = rng.choice([None, *range(9)])
        text = "".join(rng.choices(tokens, k=rng.randint(0, 6)))
        rows.append((conv_id, turn, rng.choice(roles), text))

    turns_df = table(TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["part", "position"], lit("x"))
    )
    parts_df = format_conversations(turns_df, part_turns=12).orderBy("conv_id", "part")
    transcript = col("transcript")
    parsed_rows = parts_df.select(
        "conv_id",
        parse_turns(transcript),
        extract_loss_texts(transcript, col("loss_spans")),
    ).collect()

    assert {row.conv_id for row in parsed_rows} == {row[0] for row in rows}
    assert max(len(turns) for _, turns, _ in parsed_rows) == 12
    for conv_id, conv_rows in groupby(parsed_rows, lambda row: row.conv_id):
        _, turns, loss_texts = zip(*conv_rows)
        input_turns = [
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        expected = [(role, text) for _, _, role, text in sorted(input_turns)]
        assert [tuple(turn) for part in turns for turn in part] == expected
        assert sum(loss_texts, []) == [
            text for role, text in expected if role == "assistant"
        ]


def test_empty_input_returns_no_transcripts(table):
    assert format_conversations(table(TURNS_SCHEMA, [])).collect() == []
