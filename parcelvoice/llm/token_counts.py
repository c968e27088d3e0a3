"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

All measures are additive. An insert adds a document's counts, a delete subtracts them and an update does both, so the
cost of a batch scales with its own size and the corpus is never recounted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.llm.arrays import map_texts, apply_text_defaults
from parcelvoice.llm.tokens import (
    ENCODE_BATCH_BYTES,
    broadcast_encoder,
    tokenizer_version,
)
from parcelvoice.sources import files

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURES),
    ]
)
COMMIT_SUFFIX = ".commit"


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_tokens`` and ``n_bytes`` for each row.

    Counts cover the full ``text``, with no special tokens added; null or empty text counts as zero. Null ids, sources
    and languages are preserved, duplicate rows are counted separately, other columns are ignored, and empty input
    produces empty output.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(get_encoder()(texts))

    return apply_text_defaults(documents).select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer_version(tokenizer_file)).alias("tokenizer_version"),
        map_texts("text", lambda: count_batch, "long", ENCODE_BATCH_BYTES).alias(
            "n_tokens"
        ),
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas that add the given document counts. Deltas of any type can be combined with ``union``."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas that remove documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace previous counts. An update may change a document's source, language or tokenizer."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenRollup:
    """Running totals stored in a directory, supporting a single writer and concurrent readers.

    A commit writes a new snapshot alongside the previous ones, then creates a marker recording the snapshot and batch
    id. A commit that fails before creating the marker has no effect, and a retry after that point is a no-op.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._markers())

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return ``n_documents``, ``n_tokens`` and ``n_bytes`` per group as of batch ``as_of`` (default: latest).

        Null sources and languages are valid grouping keys. Groups with no remaining documents are omitted.
        """
        markers = self._markers()
        selected_markers = (
            list(markers.values())[-1:] if as_of is None else [markers[str(as_of)]]
        )
        return self._read(
            *(files.read_text(self.spark, marker) for marker in selected_markers)
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply ``deltas`` and return True, or return False if ``batch_id`` is already committed.

        Compatible with ``foreachBatch``. A batch that would subtract more than a group's totals raises ``ValueError``
        and is not committed.
        """
        batch_id = str(batch_id)
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        combined_df = self.totals().union(deltas.select(*GROUP_COLUMNS, *MEASURES))
        totals_df = combined_df.groupBy(*GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        snapshot_id = uuid.uuid4().hex
        totals_df.filter(
            " OR ".join(f"{name} != 0" for name in MEASURES)
        ).write.parquet(self._table(snapshot_id))
        invalid_row = (
            self._read(snapshot_id)
            .filter("n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0")
            .first()
        )
        if invalid_row:
            raise ValueError(
                f"Batch {batch_id} removes counts that were never added, leaving {invalid_row.asDict()}"
            )
        if self.batches() != committed_ids:
            raise RuntimeError(
                f"Another job committed to {self.path} meanwhile; commit batch {batch_id} again"
            )
        marker = f"{len(committed_ids):012d}-{quote(batch_id, safe='')}{COMMIT_SUFFIX}"
        files.create_text_file(
            self.spark, files.join(self.path, "commits", marker), snapshot_id
        )
        return True

    def _markers(self) -> dict[str, str]:
        commit_dir = files.join(self.path, "commits")
        names = sorted(
            name
            for name in files.list_names(self.spark, commit_dir)
            if name.endswith(COMMIT_SUFFIX)
        )
        return {
            unquote(name.partition("-")[2].removesuffix(COMMIT_SUFFIX)): files.join(
                commit_dir, name
            )
            for name in names
        }

    def _table(self, snapshot_id: str) -> str:
        return files.join(self.path, "totals", snapshot_id)

    def _read(self, *snapshot_ids: str) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            *map(self._table, snapshot_ids)
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = zip(
        MEASURES, (F.lit(1), F.zeroifnull("n_tokens"), F.zeroifnull("n_bytes"))
    )
    group_cols = (F.col(name).cast("string").alias(name) for name in GROUP_COLUMNS)
    return counts.select(
        *group_cols,
        *((sign * value.cast("long")).alias(name) for name, value in measures),
    )
