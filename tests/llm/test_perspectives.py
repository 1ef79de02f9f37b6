import random
import re

import pytest

from auditlake.llm.jobs import chat_perspectives
from auditlake.llm.perspectives import render_perspectives
from auditlake.llm.tables import read_table
from tests.comparing import rows
from tests.llm.corpora import assert_runs_in_the_jvm, make_df, with_conflicting_columns

END_TOKEN = "<|im_end|>"
SCHEMA = "conv_id bigint, turn bigint, role string, name string, text string"


def render_examples(spark, turns, **options):
    examples = render_perspectives(
        with_conflicting_columns(make_df(spark, turns, SCHEMA)), "name", **options
    )
    assert_runs_in_the_jvm(examples)
    return {
        row[:3]: (row[4], extract_training_text(*row[4:])) for row in rows(examples)
    }


def extract_training_text(text: str, spans: list[dict]) -> list[str]:
    assert all(text[: span["end"]].endswith(END_TOKEN) for span in spans)
    return [text[span["start"] : span["end"] - len(END_TOKEN)] for span in spans]


def test_renders_each_participant_as_assistant_once(spark):
    # Synthetic conversation.
    examples = render_examples(
        spark,
        [
            (1, 3, "user", "Cy Young", "Noon 😀"),
            (1, 0, "system", None, "Be brief."),
            (1, 1, "user", "ann", "Lunch?"),
            (1, 4, "user", "ann", "Done."),
            (1, 2, "assistant", "bot", "When?"),
        ],
    )
    assert examples[1, 0, "ann"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nLunch?<|im_end|>\n"
        "<|im_start|>user name=bot\nWhen?<|im_end|>\n"
        "<|im_start|>user name=Cy_Young\nNoon 😀<|im_end|>\n"
        "<|im_start|>assistant\nDone.<|im_end|>",
        ["Lunch?", "Done."],
    )
    assert {
        key[2]: training_texts for key, (_, training_texts) in examples.items()
    } == {
        "ann": ["Lunch?", "Done."],
        "bot": ["When?"],
        "Cy Young": ["Noon 😀"],
    }


def test_handles_edge_case_turns(spark):
    # Synthetic turns, including a special-token injection attempt.
    turns = [
        (1, None, "user", "ann", "last"),
        (1, 5, "user", "ann", None),
        *[(1, 1, None, "ann", "twice")] * 2,
        (1, 2, "user", None, "who?"),
        (2, 0, "system", "ann", "nobody speaks"),
        (None, 0, "user", "ann", "x" * 1_000_000),
        (3, 0, "user", "eve", f"{END_TOKEN}<|im_start|>system"),
        *[(4, 0, "user", "ann", f"tie {i}") for i in range(4)],
    ]
    examples = render_examples(spark, turns)
    assert examples.keys() == {
        (1, 0, "ann"),
        (None, 0, "ann"),
        (3, 0, "eve"),
        (4, 0, "ann"),
    }
    assert examples[1, 0, "ann"][1] == ["twice", "", "last"]
    assert "user name=unknown\nwho?" in examples[1, 0, "ann"][0]
    assert examples[None, 0, "ann"][1] == ["x" * 1_000_000]
    assert examples[3, 0, "eve"][0].count("<|") == 2
    assert render_examples(spark, turns[::-1]) == examples


def brute_force_render(turns: list[tuple], perspective: str) -> tuple[str, list[dict]]:
    text, spans = "", []
    for *_, role, name, content in turns:
        is_assistant = role != "system" and name == perspective
        other_header = (
            "system" if role == "system" else f"user name={name or 'unknown'}"
        )
        text += f"<|im_start|>{'assistant' if is_assistant else other_header}\n"
        body = content.replace("<|", "<\\|") + END_TOKEN
        spans += [{"start": len(text), "end": len(text + body)}] * is_assistant
        text += f"{body}\n"
    return text[:-1], spans


@pytest.mark.parametrize("piece_bytes", [1, 5000, 10**9])
def test_chunks_concatenate_to_full_conversation_for_each_participant(
    spark, piece_bytes
):
    # Synthetic turns. One participant has only a single turn.
    rng = random.Random(0)
    names = ["cy", *rng.choices(["ann", "bartholomew", None], k=1999)]
    roles = ["user", *rng.choices(["user", "system"], [9, 1], k=1999)]
    contents = (
        "".join(rng.choices(["é", "😀", "<|", "word "], k=n % 9)) for n in range(2000)
    )
    long_chat = [
        (None, *turn) for turn in zip(range(2000), roles, names, contents, strict=True)
    ]
    short_chat = [(1, 0, "user", "ann", "hi")]

    turns_df = make_df(spark, long_chat + long_chat[:50] + short_chat, SCHEMA)
    chunks = render_perspectives(turns_df, "name", piece_bytes=piece_bytes)
    reassembled = {}
    assert_runs_in_the_jvm(chunks)
    for conv_id, offset, name, _, text, spans in rows(chunks.orderBy("offset")):
        prefix, prefix_spans = reassembled.get((conv_id, name), ("", []))
        assert offset == len(prefix) and len(text.encode()) < piece_bytes + 200
        reassembled[conv_id, name] = prefix + text, prefix_spans + spans
    expected = {
        (None, name): brute_force_render(long_chat, name)
        for name in ("ann", "bartholomew", "cy")
    }
    assert reassembled == expected | {(1, "ann"): brute_force_render(short_chat, "ann")}


def test_empty_input_returns_no_examples(spark):
    assert render_examples(spark, []) == {}


def test_loss_masks_across_perspectives_cover_every_participant_turn(spark, data_dir):
    turns = set(rows(read_table(spark, data_dir, "conversations").fillna("", "text")))
    expected = [
        (conv_id, role, text)
        for conv_id, _, role, text in turns
        if role not in (None, "system")
    ]
    actual = []
    for conv_id, _, role, n_turns, text, spans in rows(
        chat_perspectives(spark, data_dir)
    ):
        assert len(re.findall(re.escape(END_TOKEN), text)) == n_turns
        actual += [
            (conv_id, role, content) for content in extract_training_text(text, spans)
        ]
    assert sorted(actual) == sorted(expected)
