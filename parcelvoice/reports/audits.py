"""Routine data quality audits. Multi-table audits union their inputs into a common schema to share shuffles."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.conversions import parse_time, cast_within_range
from parcelvoice.functions.text import byte_length, unaccented_lower
from parcelvoice.operators.core import Layer, rejected_rows
from parcelvoice.schema import TABLES, TIME
from parcelvoice.session import create_small_df
from parcelvoice.sources.tables import open_core, open_staging


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "orders", "order_id"),
    ForeignKey("order_payments", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("closed_deals", "seller_id", "sellers", "seller_id"),
    ForeignKey("closed_deals", "mql_id", "mql", "mql_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)

# Each predicate matches the orders that violate the rule.
TIMELINE_RULES = {
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "handed_before_purchase": "order_delivered_carrier_date < order_purchase_timestamp",
    "delivered_before_handed": "order_delivered_customer_date < order_delivered_carrier_date",
    "delivered_without_time": """order_status = 'delivered'
        AND (order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)""",
    "time_without_delivered": "order_status != 'delivered' AND order_delivered_customer_date IS NOT NULL",
}


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _index_subjects(
    spark: SparkSession, subjects: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a lookup of audit subjects, so each gets a row even without data. Shuffles carry its IDs, not names."""
    return create_small_df(
        spark,
        ((index, *row) for index, row in enumerate(subjects)),
        f"subject int, {schema}",
    )


def _unpivot_staging(
    spark: SparkSession, staging: Layer
) -> tuple[DataFrame, DataFrame]:
    """Return a lookup of staging columns by ``subject`` ID, and all cells as (``subject``, ``value``) rows."""
    columns, cell_dfs = [], []
    for table in TABLES:
        exploded = staging[table.name].select(F.posexplode(F.array(*table.columns)))
        cell_dfs.append(
            exploded.selectExpr(f"pos + {len(columns)} AS subject", "col AS value")
        )
        columns += [(table.name, name) for name in table.columns]
    return _index_subjects(
        spark, columns, "table_name string, column_name string"
    ), _union_all(cell_dfs)


@job
def column_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and bytes per staging column, as control totals for source reconciliation."""
    staging = open_staging(spark, data_dir)

    def build_totals(table_name: str, column_name: str) -> Column:
        size_bytes = F.zeroifnull(byte_length(column_name))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(size_bytes == 0).alias("empty_count"),
            F.zeroifnull(F.sum(size_bytes)).alias("byte_count"),
        )

    return _union_all(
        staging[table.name].select(
            F.inline(
                F.array(*(build_totals(table.name, name) for name in table.columns))
            )
        )
        for table in TABLES
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: missing, distinct and padded counts, maximum length and most frequent value."""
    columns, cells = _unpivot_staging(spark, open_staging(spark, data_dir))
    non_empty_filter = "FILTER (WHERE value != '')"
    profiles = (
        cells.groupBy("subject", "value")
        .count()
        .groupBy("subject")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("sum(count) FILTER (WHERE value = '') AS empty_count"),
            F.expr(f"count(*) {non_empty_filter} AS distinct_count"),
            F.expr(
                "sum(count) FILTER (WHERE startswith(value, ' ') OR endswith(value, ' ')) AS padded_count"
            ),
            F.expr(f"max(bigint(octet_length(value))) {non_empty_filter} AS max_bytes"),
            F.expr(
                f"(min(struct(-count, value)) {non_empty_filter}).value AS top_value"
            ),
            F.expr(f"max(count) {non_empty_filter} AS top_count"),
        )
    )
    count_columns = [name for name in profiles.columns if name.endswith("_count")]
    return (
        columns.join(profiles, "subject", "left")
        .drop("subject")
        .fillna(0, count_columns)
    )


@job
def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting keys per table. Both cause silent join fan-out in the marts."""
    staging = open_staging(spark, data_dir)
    keyed_tables = [table for table in TABLES if table.key]

    def build_concat_expr(columns: Iterable[str]) -> str:
        # Length-prefix each value so that different rows never concatenate to the same string.
        values = (f"coalesce({name}, '')" for name in columns)
        return (
            "concat_ws(':', "
            + ", ".join(f"string(octet_length({value})), {value}" for value in values)
            + ")"
        )

    serialized_rows = _union_all(
        staging[table.name].selectExpr(
            f"{subject_id} AS subject",
            f"{build_concat_expr(table.key)} AS key",
            f"{build_concat_expr(name for name in table.columns if name not in table.key)} AS rest",
        )
        for subject_id, table in enumerate(keyed_tables)
    )
    duplicate_stats = (
        serialized_rows.groupBy("subject", "key", "rest")
        .count()
        .groupBy("subject", "key")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("versions"))
        .groupBy("subject")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("count(*) AS key_count"),
            F.expr("sum(rows - versions) AS copied_rows"),
            F.expr("count_if(versions > 1) AS conflicting_keys"),
            F.expr("max(rows) AS max_rows_per_key"),
        )
    )
    tables = _index_subjects(
        spark, ((table.name,) for table in keyed_tables), "table_name string"
    )
    return tables.join(duplicate_stats, "subject", "left").drop("subject").fillna(0)


@job
def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and orphaned foreign keys, for which the marts fill in '' and 0.

    Child and parent keys are unioned and aggregated rather than joined, so hot keys are combined before the shuffle.
    """
    staging = open_staging(spark, data_dir)

    def select_keys(
        subject_id: int, table: str, column: str, is_child: int
    ) -> DataFrame:
        key = F.coalesce(column, F.lit("")).alias("key")
        return staging[table].select(
            F.lit(subject_id).alias("subject"), key, F.lit(is_child).alias("is_child")
        )

    all_keys = _union_all(
        select_keys(subject_id, *side)
        for subject_id, fk in enumerate(FOREIGN_KEYS)
        for side in [
            (fk.child_table, fk.child_column, 1),
            (fk.parent_table, fk.parent_column, 0),
        ]
    )
    orphan_stats = (
        all_keys.groupBy("subject", "key")
        .agg(
            F.expr("sum(is_child) AS children"),
            F.expr("key != '' AND min(is_child) = 1 AS is_orphan"),
        )
        .groupBy("subject")
        .agg(
            F.expr("sum(children) AS child_rows"),
            F.expr("sum(children) FILTER (WHERE key = '') AS missing_rows"),
            F.expr("sum(children) FILTER (WHERE is_orphan) AS orphan_rows"),
            F.expr("count_if(is_orphan) AS orphan_keys"),
        )
    )
    table_pairs = ((fk.child_table, fk.parent_table) for fk in FOREIGN_KEYS)
    relationships = _index_subjects(
        spark, table_pairs, "child_table string, parent_table string"
    )
    return relationships.join(orphan_stats, "subject", "left").drop("subject").fillna(0)


@job
def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct timestamp string in staging once, and report its parsed value and occurrence count."""
    staging = open_staging(spark, data_dir)
    time_columns = {
        table.name: [field.name for field in table.fields if field.kind == TIME]
        for table in TABLES
    }
    raw_values = _union_all(
        staging[name].select(F.explode(F.array(*columns)).alias("raw_value"))
        for name, columns in time_columns.items()
        if columns
    )
    counts = (
        raw_values.filter("raw_value != ''")
        .groupBy("raw_value")
        .agg(F.count("*").alias("occurrences"))
    )
    parsed = counts.withColumn("time", parse_time(F.col("raw_value")))
    return parsed.select(
        "raw_value",
        cast_within_range(F.col("time"), TIME).alias("parsed_at"),
        "occurrences",
    )


@job
def conversion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staging value that cannot be cast to its core type, by table, column and reason."""
    staging = open_staging(spark, data_dir)
    cast_errors = _union_all(
        rejected_rows(staging[table.name], table).select(
            F.lit(table.name).alias("table_name"), "offences"
        )
        for table in TABLES
        if table.typed_fields
    )
    rejected_cells = cast_errors.selectExpr("table_name", "inline(offences)")
    return rejected_cells.groupBy(*rejected_cells.columns).agg(
        F.count("*").alias("cell_count")
    )


def count_timeline_violations(orders: DataFrame) -> DataFrame:
    """Count the core rows that violate ``TIMELINE_RULES``, per order and rule."""
    violated_rules = F.array(
        *(F.when(F.expr(condition), rule) for rule, condition in TIMELINE_RULES.items())
    )
    violations = orders.select(
        "order_id", F.explode(violated_rules).alias("rule")
    ).filter("rule IS NOT NULL")
    return violations.groupBy("order_id", "rule").agg(F.count("*").alias("row_count"))


@job
def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose timestamps are out of sequence or contradict their status, which distorts delivery metrics."""
    return count_timeline_violations(open_core(spark, data_dir)["orders"])


def build_canonical_city_map(customers: DataFrame) -> DataFrame:
    """Map each state and city spelling to the most frequent variant that differs only in case, accents or padding."""
    variants = customers.groupBy("customer_state", "customer_city").agg(
        F.count("*").alias("row_count")
    )
    normalized = variants.withColumns(
        {
            name: F.trim(unaccented_lower(f"customer_{name}"))
            for name in ("state", "city")
        }
    )
    city_window = Window.partitionBy("state", "city")
    most_frequent = F.min(
        F.struct(-F.col("row_count"), "customer_state", "customer_city")
    ).over(city_window)
    return normalized.withColumn("commonest", most_frequent).selectExpr(
        *variants.columns,
        "commonest.customer_state AS canonical_state",
        "commonest.customer_city AS canonical_city",
    )


@job
def canonical_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of a city to a canonical name, so that regional aggregates are not split."""
    return build_canonical_city_map(open_core(spark, data_dir)["customers"])
