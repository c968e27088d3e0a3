"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from parcelvoice.llm import chat
from parcelvoice.llm.queries import conversation_digests
from parcelvoice.session import create_small_df
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows, get_final_plan

PLAIN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
TYPED_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def expected_digests(conv_id, turns):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256_hex("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(loss_text),
        sha256_hex(loss_text),
    )


def test_turns_and_loss_mask_round_trip_with_arbitrary_text(spark):
    rng = random.Random(3)
    fragments = [
        "<s>",
        "</s>",
        "<|content|>",
        "<|image_1|>",
        "[INST]",
        "[/INST]",
        *"<[\\\\|/$\n🙂é",
        "s>",
        "INST]",
        "ok",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(5)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [
        ("assistant", generate_text(0, 100_000) + "<" + "\\" * 50_000 + "s>")
    ] + [("assistant", "yes")] * 3_000
    records = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(records)
    result_df = conversation_digests(
        with_clashing_columns(create_small_df(spark, records, PLAIN_SCHEMA))
    )
    assert_same_rows(
        result_df.drop("formatted_chars"),
        [expected_digests(*conversation) for conversation in conversations.items()],
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    records = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, None, None, None),
        *[(None, 0, "assistant", "again")] * 2,
    ]
    expected = [
        expected_digests(1, [("", ""), ("user", "a"), ("user", "b")]),
        expected_digests(None, [("assistant", "again")] * 2),
    ]
    assert_same_rows(
        conversation_digests(create_small_df(spark, records, PLAIN_SCHEMA)).drop(
            "formatted_chars"
        ),
        expected,
    )
    assert (
        conversation_digests(create_small_df(spark, [], PLAIN_SCHEMA)).collect() == []
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "é <|image_9|> <"},
        {"type": "gesture", "text": "/s>"},
        {"type": "image", "uri": "box.png", "width": 900, "height": 448},
        {"type": "audio", "uri": "call.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "label.pdf", "pages": 3},
        {"type": "text", "text": "Here."},
    ]
    unsized_parts = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": -1},
        None,
    ]
    records = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (2, 0, "user", unsized_parts),
    ]
    records += [(2, 1, "a", None), (2, 2, "b", [])]
    formatted_df = chat.format_conversations(
        create_small_df(spark, records, TYPED_SCHEMA)
    )
    result_df = formatted_df.withColumn(
        "learned", chat.extract_spans("formatted", "loss_spans")
    )
    plan = get_final_plan(result_df).partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    first, second = sorted(result_df.collect())
    assert first.formatted == (
        "<s>user<|content|>é <\\|image_9|> <\n/s>\n<|image_1|>\n<|audio_2|></s>"
        "<s>assistant<|content|><|document_3|>\nHere.</s>"
    )
    encoded = first.formatted.encode()
    assert [
        (
            attachment.uri,
            encoded[attachment.start :][: attachment.length],
            attachment.tokens,
        )
        for attachment in first.attachments
    ] == [
        ("box.png", b"<|image_1|>", 4 * 256),
        ("call.wav", b"<|audio_2|>", 51),
        ("label.pdf", b"<|document_3|>", 3 * 512),
    ]
    assert (first.attachment_tokens, first.learned) == (2611, ["Here."])
    assert [attachment.tokens for attachment in second.attachments] == [512, 1, 512]
    assert second.formatted.endswith(
        "<|document_3|>\n</s><s>a<|content|></s><s>b<|content|></s>"
    )


def test_splits_long_conversation_into_segments(spark):
    turns_df = create_small_df(
        spark, [(1, turn, "user", str(turn)) for turn in range(250)], PLAIN_SCHEMA
    )
    segments_df = chat.format_conversations(
        turns_df.withColumn("parts", chat.text_parts("text")), turns_per_row=100
    )
    texts = [
        row[0]
        for row in segments_df.sort("segment")
        .select(chat.parse_turns("formatted")["text"])
        .collect()
    ]
    assert list(map(len, texts)) == [100, 100, 50] and sum(texts, []) == list(
        map(str, range(250))
    )
