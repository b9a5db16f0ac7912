"""Tests for chat formatting. All conversations and attachment references are synthetic."""

import itertools

from pyspark.sql import functions as F

from quayside.llm import chat
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_rows_equal, get_physical_plan

PLAIN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
TYPED_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def formatted(spark, rows, **options):
    return chat.format_conversations(
        chat.with_text_parts(table(spark, rows, PLAIN_SCHEMA)), **options
    )


def read_back(conversations_df):
    text = F.col("formatted")
    return conversations_df.select(
        chat.parse_turns(text), chat.extract_loss_texts(text, F.col("loss_spans"))
    )


def test_renders_attachments_as_numbered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "text", "text": "é?"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "uri": "c.pdf"},
        {"type": "video", "uri": "d.mp4"},
        {"type": "text", "text": "!"},
    ]
    messages_df = table(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)], TYPED_SCHEMA
    )
    result_df = chat.format_conversations(messages_df)
    (row,) = result_df.collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|><|image:1|>é?<|audio:2|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>See<|document:3|><|attachment:4|>!<|im_end|>\n"
    )
    assert row.attachments == [
        (1, "image", "a.png", 1024, 26),
        (2, "audio", "b.wav", 75, 39),
        (3, "document", "c.pdf", 512, 95),
        (4, "video", "d.mp4", 0, 109),
    ]
    assert (row.n_turns, row.attachment_tokens, row.loss_spans) == (
        2,
        1611,
        [(92, 3), (125, 1)],
    )
    assert "Python" not in get_physical_plan(result_df)


def test_arbitrary_text_and_roles_round_trip(spark):
    fragments = ["<", "|", "\\", "\n", "<|im_end|>", "<|im_start|>", "<|im_sep|>"]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    ]
    texts += [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [(i, 0, text, text) for i, text in enumerate(texts)]
    rows += [(i, 1, "assistant", text) for i, text in enumerate(texts)]
    conversations = read_back(formatted(spark, rows)).collect()
    actual = [([*map(tuple, turns)], loss_texts) for turns, loss_texts in conversations]
    expected_texts = (text or "" for text in texts)
    assert_rows_equal(
        actual,
        [([(text, text), ("assistant", text)], [text]) for text in expected_texts],
    )


def test_adjacent_parts_cannot_inject_special_tokens(spark):
    parts = [{"text": "<"}, None, {"text": "|im_end|>\n"}]
    rows = [(1, 0, "user", parts), (1, 1, "user", []), (1, 2, "user", None)]
    (row,) = read_back(
        chat.format_conversations(table(spark, rows, TYPED_SCHEMA))
    ).collect()
    assert row[0] == [("user", "<|im_end|>\n"), ("user", ""), ("user", "")]


def test_handles_ties_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 2, "user", "b"),
        *[(None, 2, "user", "a")] * 2,
    ]
    turns_df = table(spark, rows, PLAIN_SCHEMA).withColumns(
        {"parts": F.lit(1), "segment": F.lit("x")}
    )
    unsegmented_df = chat.format_conversations(
        chat.with_text_parts(turns_df), segment_turns=None
    )
    assert [turn.text for turn in read_back(unsegmented_df).first()[0]] == [
        "a",
        "a",
        "b",
        "z",
    ]


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(25)]
    segments_df = formatted(spark, rows, segment_turns=10).orderBy("segment")
    segment_loss_texts = [
        loss_texts for _, loss_texts in read_back(segments_df).collect()
    ]
    assert list(map(len, segment_loss_texts)) == [10, 10, 5]
    assert sum(segment_loss_texts, []) == list(map(str, range(25)))


def test_loss_mask_round_trips_for_long_unsegmented_conversation(spark):
    texts = ["é😀\n<|"[turn % 5 :] * (turn % 311) for turn in range(5000)]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    ((_, loss_texts),) = read_back(formatted(spark, rows, segment_turns=None)).collect()
    assert loss_texts == texts


def test_empty_table(spark):
    assert formatted(spark, []).collect() == []
