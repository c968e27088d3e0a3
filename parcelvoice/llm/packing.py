"""Pack documents into training sequences with little padding, splitting only those longer than one sequence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from parcelvoice.llm import bin_completion
from parcelvoice.llm.arrays import apply_text_defaults, split_batches, sanitize_text
from parcelvoice.llm.tokens import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from parcelvoice.session import get_shuffle_partitions
from parcelvoice.sources.tasks import to_batches

PACKED_PIECE_SCHEMA = "piece int, start long, length long, token_ids binary, sequence_id long, offset long"
MIN_SEARCH_STEPS = 200_000
TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    doc_id: Any
    piece: int
    start: int
    length: int
    token_ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    window: int = 8192,
    steps_per_piece: int = 60,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and pack into sequences of at most ``capacity`` tokens.

    Longer documents are split into a first piece holding the remainder, followed by full-length pieces. Returns one row
    per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``token_ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` (token offset in the sequence).

    A single shuffle gives every task a representative distribution of document lengths, regardless of input order.
    Each task tokenizes its partition and packs ``window`` pieces at a time using bin completion, with a search budget
    of ``steps_per_piece`` steps per piece. The least-filled sequences are repacked in the next window. Rows are sorted
    within partitions, so task retries produce the same sequences.

    A null or empty text yields one piece containing ``eos_token_id``. Every row counts as a document, including
    duplicate rows and rows with a null or duplicate ``doc_id``. Other columns are ignored. Empty input produces empty
    output.
    """
    if capacity < 1 or window < 2:
        raise ValueError("capacity must be at least 1 and window at least 2")
    spark = apply_text_defaults(documents).sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)
    texts_df = documents.select(
        F.col("doc_id").alias("doc_id"), sanitize_text("text").alias("text")
    )
    schema = StructType(
        [
            StructField("doc_id", texts_df.schema["doc_id"].dataType),
            *StructType.fromDDL(PACKED_PIECE_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _iter_packed_sequences(
            _pieces(batches, get_encoder(), capacity, eos_token_id),
            capacity,
            window,
            steps_per_piece,
        )
        rows = (
            (*piece, sequence_id, offset)
            for sequence_id, pieces in enumerate(
                sequences, TaskContext.get().partitionId() << 36
            )
            for piece, offset in zip(
                pieces, accumulate((piece.length for piece in pieces), initial=0)
            )
        )
        return to_batches(rows, arrow_schema, TOKENS_PER_BATCH // capacity + 1)

    # Each partition ends with a partially filled sequence, so aim for at least half a window of documents in each.
    num_partitions = min(
        max(texts_df.count() // (window // 2), 1), get_shuffle_partitions(spark)
    )
    shuffled_df = texts_df.repartition(
        num_partitions, "doc_id", F.xxhash64("text"), F.spark_partition_id()
    )
    return shuffled_df.sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    ).mapInArrow(pack_partition, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Assemble the output of ``pack_documents`` into sequences for a training data loader.

    Returns one row per ``sequence_id``, with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets`` in order.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pieces(
    batches: Iterable[pa.RecordBatch], encode: Encoder, capacity: int, eos_token_id: int
) -> Iterator[Piece]:
    eos_bytes = eos_token_id.to_bytes(4, "little")
    for batch in split_batches(batches, ENCODE_BATCH_BYTES):
        encoded = encode(batch["text"])
        token_ids = encoded.values.to_numpy().astype("<u4", copy=False)
        offsets = encoded.offsets.to_pylist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            token_bytes = token_ids[doc_start:doc_end].tobytes() + eos_bytes
            start = 0
            for piece_index, stop in enumerate(
                range(
                    (doc_end - doc_start) % capacity + 1,
                    doc_end - doc_start + 2,
                    capacity,
                )
            ):
                yield Piece(
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    token_bytes[4 * start : 4 * stop],
                )
                start = stop


def _iter_packed_sequences(
    pieces: Iterable[Piece], capacity: int, window: int, steps_per_piece: int
) -> Iterator[list[Piece]]:
    buffer: list[Piece] = []
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        if len(buffer) >= window:
            sequences = _pack_window(buffer, capacity, steps_per_piece)
            buffer = []
            while sequences and len(buffer) + len(sequences[-1]) <= window // 8:
                buffer += sequences.pop()
            yield from sequences
        buffer.append(piece)
    yield from _pack_window(buffer, capacity, steps_per_piece)


def _pack_window(
    pieces: list[Piece], capacity: int, steps_per_piece: int
) -> list[list[Piece]]:
    """Bin-pack the pieces into sequences, sorted by descending token count."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[piece.length].append(piece)
    max_steps = max(steps_per_piece * len(pieces), MIN_SEARCH_STEPS)
    bins = bin_completion.pack([piece.length for piece in pieces], capacity, max_steps)
    return [
        [by_length[length].pop() for length in lengths]
        for lengths in sorted(bins, key=sum, reverse=True)
    ]
