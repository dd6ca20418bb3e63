"""Convert chat logs to training text by replaying each conversation's events and rendering the final messages.

Each event has a ``conv_id``, a ``turn``, a log sequence number ``seq``, a ``role``, a ``text``
and one of the following ``kind`` values:

==============  =========================================================
``message``     starts a new message in the turn, ending the previous one
``delta``       appends streamed text to the current message
``edit``        replaces the text of the current message
``regenerate``  restarts the current message, with a new role if given
``delete``      removes the current message
==============  =========================================================
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm.tasks import Batches, map_batches, text_or_empty

TRAINED_ROLE = "assistant"

# A turn is rendered as "<turn>ROLE<text>TEXT</turn>" plus a newline. Roles and texts are escaped by inserting
# a backslash before every backslash and after the "<" of every delimiter, so they never contain a delimiter.
_ESCAPE_PATTERN = re.compile(r"(?=\\)|(?<=<)(?=turn>|text>|/turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)

_FORMATTED_SCHEMA = "conv_id bigint, segment bigint, part int, formatted string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 256


class Message(NamedTuple):
    role: str
    text: str


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns to an event log with one ``message`` event per row, including duplicate rows."""
    return turns.selectExpr(
        "conv_id",
        "turn",
        "CAST(NULL AS bigint) AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def format_conversations(events: DataFrame, turns_per_row: int = 1024) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``segment``, ``part``, ``formatted`` and ``loss_spans``.

    A conversation normally produces one row. Long conversations are partitioned by turn range into rows
    sequenced by ``segment`` and ``part``. Conversations with no remaining messages produce no rows.

    Null roles and texts are treated as empty. Null turns and sequence numbers sort last, and ties are broken
    by kind, role and text. Null ids are grouped into one conversation. Redelivered events are deduplicated
    if they have a ``seq``. Events with an unknown or null kind are ignored.
    """
    normalized = events.select(
        *(F.col(name).cast("bigint") for name in ("conv_id", "turn", "seq")),
        "kind",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty(),
    )
    segment = F.expr(f"turn div {turns_per_row}")
    sort_cols = map(F.asc_nulls_last, normalized.columns)
    sorted_events = (
        normalized.withColumn("segment", segment)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(*sort_cols)
    )
    return _map_rows(
        sorted_events, partial(_format_segments, turns_per_row), _FORMATTED_SCHEMA
    )


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute SHA-256 digests of their turns and the text in their loss spans.

    Hashing is sequential, so each conversation's rows are streamed through one task in constant memory.
    """
    partitioned = formatted.select(
        "conv_id", "segment", "part", "formatted", "loss_spans"
    ).repartition("conv_id")
    return _map_rows(
        partitioned.sortWithinPartitions(
            "conv_id", F.asc_nulls_last("segment"), "part"
        ),
        _compute_digests,
        _DIGEST_SCHEMA,
    )


def replay_turn_events(events: Iterable[dict]) -> Iterator[Message]:
    """Replay a turn's events and yield the final messages in order.

    A ``delta``, ``edit`` or ``regenerate`` event starts a new message if there is no current one.
    """
    role, chunks, previous = "", [], None
    for event in events:
        if event == previous and event["seq"] is not None:
            continue
        previous, kind = event, event["kind"]
        if kind == "message" and chunks:
            yield Message(role, "".join(chunks))
        if kind == "message" or (
            kind in ("delta", "edit", "regenerate") and not chunks
        ):
            role, chunks = event["role"], [event["text"]]
        elif kind == "delta":
            chunks.append(event["text"])
        elif kind == "edit":
            chunks = [event["text"]]
        elif kind == "regenerate":
            role = event["role"] or role
            chunks = [event["text"]]
        elif kind == "delete":
            chunks = []
    if chunks:
        yield Message(role, "".join(chunks))


def render(messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and the spans of assistant text as end-exclusive code point offsets."""
    turns, loss_spans, offset = [], [], 0
    for role, text in messages:
        header = f"<turn>{escape(role)}<text>"
        body = escape(text)
        if role == TRAINED_ROLE:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(f"{header}{body}</turn>\n")
        offset += len(turns[-1])
    return "".join(turns), loss_spans


def parse(formatted: str) -> list[Message]:
    """Parse text produced by :func:`render` back into messages."""
    return [
        Message(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\\", text) if "<" in text or "\\" in text else text


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def _format_segments(turns_per_row: int, events: Iterable[dict]) -> Iterator[tuple]:
    for key, segment in groupby(events, itemgetter("conv_id", "segment")):
        messages = chain.from_iterable(
            replay_turn_events(turn) for _, turn in groupby(segment, itemgetter("turn"))
        )
        for part, chunk in enumerate(_iter_chunks(messages, turns_per_row)):
            yield *key, part, *render(chunk)


def _compute_digests(rows: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted = part["formatted"]
            messages = parse(formatted)
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in messages).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(messages)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _iter_chunks(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk


def _map_rows(
    rows: DataFrame, func: Callable[[Iterable[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, streaming input and output as Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        results = func(chain.from_iterable(batch.to_pylist() for batch in batches))
        for chunk in _iter_chunks(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_batches(rows, process_batches, schema)
