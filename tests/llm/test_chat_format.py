"""Tests for formatting and parsing conversations. All turns and attachments are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col, lit

from keywharf.llm import chat_format as chat
from tests.builders import make_df
from tests.support import get_executed_plan, collect_sorted_rows

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
)

FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    chat.TURN,
    chat.SAY,
    chat.END,
    "<|image|>",
    *"<[\\|/s>é😀\n$",
    "INST]",
    "[IN",
    "ST]",
]


def generate_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_texts_and_roles_round_trip_exactly(spark):
    rng = random.Random(0)
    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text(rng)]),
                generate_adversarial_text(rng),
            )
            for _ in range(12)
        ]
        for conv_id in [None, *range(60)]
    }
    conversations[60] = [
        (None, None),
        ("assistant", None),
        ("assistant", "long é " * 200_000),
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    clashing_columns = {
        name: lit("extra")
        for name in ("start", "pieces", "parts", "segment", "turns", "formatted")
    }
    digests_df = chat.conversation_digests(
        make_df(spark, TEXT_TURN_SCHEMA, rows).withColumns(clashing_columns)
    )

    def compute_expected_digest(turns: list[tuple]) -> tuple:
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        return len(turns), sha256_hex(transcript), len(loss_text), sha256_hex(loss_text)

    actual = collect_sorted_rows(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )
    assert actual == [
        (conv_id, *compute_expected_digest(turns))
        for conv_id, turns in conversations.items()
    ]


def test_concatenated_parts_never_form_a_control_string(spark):
    rng = random.Random(1)
    parts_by_turn = [
        [generate_adversarial_text(rng) for _ in range(4)] for _ in range(300)
    ] + [list(text) for text in chat.CONTROL_STRINGS]
    rows = [
        (n, 0, "assistant", [{"type": "text", "text": text} for text in parts])
        for n, parts in enumerate(parts_by_turn)
    ]
    formatted_df = chat.format_conversations(
        make_df(spark, MULTIPART_TURN_SCHEMA, rows)
    )
    loss_text_col = chat.extract_loss_text(col("formatted"), col("loss_spans"))
    for (_, text, loss_text), parts in zip(
        collect_sorted_rows(formatted_df.select("conv_id", "formatted", loss_text_col)),
        parts_by_turn,
        strict=True,
    ):
        content = text.removeprefix(f"{chat.TURN}assistant{chat.SAY}").removesuffix(
            chat.END
        )
        assert not any(control in content for control in chat.CONTROL_STRINGS)
        assert loss_text == "".join(parts)


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "é <|image|>?"},
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "hologram", "text": "!"},
    ]
    answer = [{"type": "document", "uri": "c.pdf", "pages": 3}, {"type": "image"}]
    turns_df = make_df(
        spark,
        MULTIPART_TURN_SCHEMA,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
    )
    [row] = chat.format_conversations(turns_df).collect()
    assert row.formatted.splitlines() == [
        r"<|turn|>user<|say|>é <\|image|>?<|image|><|audio|>!<|end|>",
        "<|turn|>assistant<|say|><|document|><|image|><|end|>",
        "<|turn|>user<|say|><|end|>",
    ]
    expected_attachments = [
        ("image", "a.png", 768),
        ("audio", "b.wav", 50),
        ("document", "c.pdf", 1536),
        ("image", None, 256),
    ]
    assert (
        [tuple(attachment)[1:] for attachment in row.attachments],
        row.attachment_tokens,
    ) == (expected_attachments, 2610)
    data = row.formatted.encode()
    assert all(
        data[attachment.start :].startswith(f"<|{attachment.type}|>".encode())
        for attachment in row.attachments
    )
    assert [data[start:end] for start, end in row.loss_spans] == [
        b"<|document|><|image|>"
    ]


def test_tied_duplicate_and_unnumbered_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, 5, "tool", "z"),
    ]
    turns_df = make_df(spark, TEXT_TURN_SCHEMA, rows).withColumn(
        "parts", chat.text_parts(col("text"))
    )
    texts_df = chat.format_conversations(turns_df).select(
        chat.parse_turns(col("formatted"))["text"]
    )
    assert collect_sorted_rows(texts_df) == [(["z", "a", "a", "b", "last"],)]


def test_segments_concatenate_to_the_full_conversation(spark):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role"
    )
    turns_df = turns_df.withColumn("parts", chat.text_parts(col("turn").cast("string")))
    unsegmented_df = chat.format_conversations(turns_df)
    segments = collect_sorted_rows(
        chat.format_conversations(turns_df, turns_per_segment=100),
        "segment",
        "formatted",
    )
    assert (len(segments), "".join(text for _, text in segments)) == (
        50,
        unsegmented_df.first().formatted,
    )
    assert re.findall("Exchange|Python|Arrow", get_executed_plan(unsegmented_df)) == [
        "Exchange"
    ]


def test_empty_input_returns_no_conversations(spark):
    assert chat.conversation_digests(make_df(spark, TEXT_TURN_SCHEMA, [])).isEmpty()
