"""Tests for conversation formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, rows
from tiffin.llm import chat

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(["<turn>", "<text>", "</turn>", "<\\/turn>", *"\\<\n🙂", "/turn>"])
).map("".join)


def parse_formatted_messages(formatted_df):
    return [
        message
        for *_, text in rows(formatted_df, "segment", "part", "formatted")
        for message in chat.parse(text)
    ]


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(messages):
    formatted, loss_spans = chat.render(messages)
    assert chat.parse(formatted) == messages
    assert [formatted.count(marker) for marker in ("<turn>", "<text>", "</turn>")] == [
        len(messages)
    ] * 3
    assistant_texts = [text for role, text in messages if role == "assistant"]
    assert [
        chat.unescape(formatted[start:end]) for start, end in loss_spans
    ] == assistant_texts


def test_round_trips_sample_conversations_and_embedded_markers(spark, sample):
    turns = [
        tuple(turn.values())
        for turn in pq.read_table(f"{sample}/conversations.parquet").to_pylist()
    ]
    turns += [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    events = []
    transcripts = defaultdict(list)
    loss_texts = defaultdict(str)
    for conv_id, turn, role, text in sorted(turns):
        turn_events = [
            ("message", "first attempt"),
            ("regenerate", text[:5]),
            ("delta", text[5:]),
        ]
        events += [
            (conv_id, turn, seq, kind, role, part)
            for seq, (kind, part) in enumerate(turn_events)
        ]
        transcripts[conv_id].append(f"{role}\n{text}\n")
        loss_texts[conv_id] += text if role == "assistant" else ""
    digests = {
        n: [
            sha256(text.encode()).hexdigest()
            for text in ("".join(transcripts[n]), loss_texts[n])
        ]
        for n in transcripts
    }
    expected = [
        (n, len(transcripts[n]), full_digest, len(loss_texts[n]), loss_digest)
        for n, (full_digest, loss_digest) in digests.items()
    ]
    actual_df = chat.compute_conversation_digests(
        chat.format_conversations(create_df(spark, EVENT_SCHEMA, events))
    )
    assert rows(actual_df.drop("formatted_chars")) == expected


def test_out_of_order_events_are_applied_in_sequence_order(spark):
    event_log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Wha"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, "H"),
        (1, "delta", None, "i"),
        (1, "delta", None, "i"),
        (1, "reaction", "user", "ignored"),
        (1, None, None, "ignored"),
        (2, "message", "user", "never mind"),
        (2, "delete", None, None),
        (3, "delete", None, None),
        (4, "delta", "assistant", "Bye"),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)] * 2
    random.Random(0).shuffle(events)
    events_df = create_df(spark, EVENT_SCHEMA, events).repartition(5)
    formatted_df = chat.format_conversations(
        events_df.withColumn("segment", F.lit("clash"))
    )
    assert parse_formatted_messages(formatted_df) == [
        ("user", "Hello"),
        ("assistant", "Hii"),
        ("assistant", "Bye"),
    ]


def test_handles_nulls_ties_and_duplicates_in_turn_table(spark):
    long_text = "é</turn>" * 100_000
    turns = [
        (1, None, "user", "last"),
        (1, 1, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, None, None),
    ]
    turns_df = create_df(
        spark, TURN_SCHEMA, [*turns, (1, 0, "user", "b"), (None, 0, "assistant", "x")]
    )
    transcript = f"\n\nuser\nb\nuser\nb\nassistant\n{long_text}\nuser\nlast\n"
    digests_df = chat.compute_conversation_digests(
        chat.format_conversations(chat.events_from_turns(turns_df))
    )
    assert rows(digests_df.drop("formatted_chars")) == [
        (None, 1, sha256(b"assistant\nx\n").hexdigest(), 1, sha256(b"x").hexdigest()),
        (
            1,
            5,
            sha256(transcript.encode()).hexdigest(),
            len(long_text),
            sha256(long_text.encode()).hexdigest(),
        ),
    ]


def test_long_conversation_round_trips_when_split_across_rows(spark):
    turns = [
        (1, turn // 2, ("assistant", "user")[turn % 2], f"turn {turn}")
        for turn in range(-30, 300)
    ]
    events_df = chat.events_from_turns(create_df(spark, TURN_SCHEMA, turns))
    split_df = chat.format_conversations(events_df, turns_per_row=7)
    unsplit_df = chat.format_conversations(events_df)
    assert split_df.count() > 40 and unsplit_df.count() == 1
    assert parse_formatted_messages(split_df) == [turn[2:] for turn in turns]
    assert rows(chat.compute_conversation_digests(split_df)) == rows(
        chat.compute_conversation_digests(unsplit_df)
    )


def test_empty_event_log(spark):
    assert (
        rows(
            chat.compute_conversation_digests(
                chat.format_conversations(create_df(spark, EVENT_SCHEMA, []))
            )
        )
        == []
    )
