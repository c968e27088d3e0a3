"""Build the analytics layer. Each mart is fully overwritten and ordered by its sort key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.operators import marts
from parcelvoice.operators.core import Layer, CachedLayer
from parcelvoice.operators.joins import COPIES, expand_copies_sorted
from parcelvoice.session import run_in_parallel, create_small_df
from parcelvoice.sources import files
from parcelvoice.sources.tables import open_core
from parcelvoice.sources.warehouse import ANALYTICS, STATE, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A data mart definition. Each build reports the sum of ``check_column`` as a control total for comparing runs.

    ``build`` may collapse duplicate rows into a ``copies`` count, which is expanded only after sorting. Rows with the
    same ``alike_by`` key share many values, so clustering them greatly improves file and shuffle compression.
    """

    name: str
    build: Callable[[Layer], DataFrame]
    sort_by: tuple[str, ...]
    check_column: str = "review_score"
    alike_by: tuple[str, ...] = ()

    def _checkpointed(
        self, warehouse: Warehouse, core: Layer, core_version: str
    ) -> DataFrame:
        spark = warehouse.spark
        name = f"joined/{self.name}"
        # Overwriting the checkpoint also deletes the previous version's marker file.
        marker_path = warehouse.path(STATE, name, f"_FROM_{core_version}")
        if not files.exists(spark, marker_path):
            df = self.build(core)
            warehouse.replace(
                STATE,
                name,
                df.sortWithinPartitions(*self.alike_by) if self.alike_by else df,
            )
            files.create_text_file(spark, marker_path, "")
        return warehouse.read(STATE, name)

    def store(
        self, warehouse: Warehouse, core: Layer, core_version: str | None = None
    ) -> DataFrame:
        """Overwrite the mart. If ``core_version`` is set, checkpoint the joins so they run only once per version."""
        df = (
            self._checkpointed(warehouse, core, core_version)
            if core_version
            else self.build(core)
        )
        if COPIES in df.columns:
            return warehouse.replace(
                ANALYTICS, self.name, expand_copies_sorted(df, self.sort_by)
            )
        return warehouse.replace(ANALYTICS, self.name, df, self.sort_by)


def _build_sentiment_counted(core: Layer) -> DataFrame:
    return marts.review_sentiment_counted(
        core["order_reviews"], marts.order_context(core)
    )


SENTIMENT = Mart(
    "mart_review_sentiment",
    _build_sentiment_counted,
    ("review_id",),
    alike_by=(
        "comment_length",
        "customer_feedback_topic",
        "review_score",
        "customer_state",
        "customer_city",
    ),
)
DELIVERY = Mart(
    "mart_delivery_impact",
    marts.delivery_impact_counted,
    ("is_late", "order_id"),
    alike_by=(
        "days_delay",
        "seller_handling_days",
        "carrier_transit_days",
        "purchase_date",
    ),
)
QUALITY = Mart(
    "mart_product_seller_quality",
    marts.product_seller_quality_counted,
    ("seller_id", "order_id"),
    alike_by=("seller_id", "product_id", "review_score"),
)
REGIONAL = Mart(
    "mart_regional_logistics",
    marts.regional_logistics,
    ("avg_review_score",),
    "total_orders",
)
MARTS = (SENTIMENT, DELIVERY, QUALITY, REGIONAL)


class MartOutcome(NamedTuple):
    mart_name: str
    status: str
    row_count: int | None = None
    check_total: int | None = None


class MartBuildError(RuntimeError):
    """Raised when at least one mart fails to build. The remaining marts are still built."""


def write_marts(
    warehouse: Warehouse,
    core: Layer,
    selected_marts: Sequence[Mart] = MARTS,
    core_version: str | None = None,
) -> list[MartOutcome]:
    """Build the marts in parallel. Marts are independent, so a failure is reported without blocking the others.

    A rerun with the same ``core_version`` repeats the sort and write but reuses completed join checkpoints.
    """
    core = CachedLayer(core)

    def build_mart(mart: Mart) -> MartOutcome:
        try:
            count, total = (
                mart.store(warehouse, core, core_version)
                .agg(F.count("*"), F.sum(mart.check_column))
                .first()
            )
        except Exception:
            log.exception("analytics.%s could not be built", mart.name)
            return MartOutcome(mart.name, "failed")
        log.info("analytics.%s holds %d rows", mart.name, count)
        return MartOutcome(mart.name, "built", count, total or 0)

    return run_in_parallel(warehouse.spark, build_mart, selected_marts)


def get_failed_marts(outcomes: Sequence[MartOutcome]) -> list[str]:
    return [outcome.mart_name for outcome in outcomes if outcome.status == "failed"]


@job
def build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all four marts and report the status, row count and control total of each."""
    outcomes = write_marts(
        Warehouse.at(spark, warehouse_dir), open_core(spark, data_dir)
    )
    if failed_marts := get_failed_marts(outcomes):
        log.error("The run failed: %s could not be built", ", ".join(failed_marts))
    return create_small_df(
        spark,
        outcomes,
        "mart_name string, status string, row_count long, check_total long",
    )


@job
def mart_review_sentiment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sentiment mart: each review with its sentiment, topic, region and product category."""
    return SENTIMENT.store(
        Warehouse.at(spark, warehouse_dir), open_core(spark, data_dir)
    )


@job
def mart_delivery_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the delivery mart: delays, handling time, transit time and freight share with review scores."""
    return DELIVERY.store(
        Warehouse.at(spark, warehouse_dir), open_core(spark, data_dir)
    )


@job
def mart_product_seller_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the quality mart: each order item with its review score, product attributes and seller scorecard."""
    return QUALITY.store(Warehouse.at(spark, warehouse_dir), open_core(spark, data_dir))


@job
def mart_regional_logistics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the regional mart: orders, scores, delays, freight and interstate share per state and city."""
    return REGIONAL.store(
        Warehouse.at(spark, warehouse_dir), open_core(spark, data_dir)
    )
