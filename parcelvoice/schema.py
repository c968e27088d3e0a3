"""Definitions of the eleven exported tables: columns, core types, keys and sort order."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ColumnType:
    """A core-layer data type and its valid value range."""

    data_type: DataType
    least: float | str | None = None
    greatest: float | str | None = None

    @property
    def is_whole(self) -> bool:
        return isinstance(self.data_type, IntegralType)


TEXT = ColumnType(StringType())
TIME = ColumnType(TimestampNTZType(), "1970-01-01 00:00:00", "2105-12-31 23:59:59")
DECIMAL = ColumnType(DoubleType(), -sys.float_info.max, sys.float_info.max)
U8 = ColumnType(ShortType(), 0, 2**8 - 1)
U16 = ColumnType(IntegerType(), 0, 2**16 - 1)
U32 = ColumnType(LongType(), 0, 2**32 - 1)


@dataclass(frozen=True)
class Field:
    """An exported column. If ``optional``, '' is treated as null. If not ``in_core``, it is staging-only."""

    name: str
    kind: ColumnType = TEXT
    optional: bool = False
    in_core: bool = True


@dataclass(frozen=True)
class Table:
    """An exported table. ``key`` is the expected unique key, which is audited but never enforced."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    sort_by: tuple[str, ...]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def core_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.in_core)

    @property
    def typed_fields(self) -> tuple[Field, ...]:
        """Non-string core fields, which require parsing and can therefore cause a row to be rejected."""
        return tuple(field for field in self.core_fields if field.kind != TEXT)

    @property
    def staging_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def core_schema(self) -> StructType:
        return StructType(
            [
                StructField(field.name, field.kind.data_type)
                for field in self.core_fields
            ]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Table and column names match the export format, including the misspelling "lenght".
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id"),
        Field("customer_unique_id"),
        Field("customer_zip_code_prefix"),
        Field("customer_city"),
        Field("customer_state"),
    ),
    key=("customer_id",),
    sort_by=("customer_id",),
)
ORDERS = Table(
    "orders",
    (
        Field("order_id"),
        Field("customer_id"),
        Field("order_status"),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME, optional=True),
        Field("order_delivered_carrier_date", TIME, optional=True),
        Field("order_delivered_customer_date", TIME, optional=True),
        Field("order_estimated_delivery_date", TIME),
    ),
    key=("order_id",),
    sort_by=("order_purchase_timestamp",),
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_id"),
        Field("order_item_id", U8),
        Field("product_id"),
        Field("seller_id"),
        Field("shipping_limit_date", TIME),
        Field("price", DECIMAL),
        Field("freight_value", DECIMAL),
    ),
    key=("order_id", "order_item_id"),
    sort_by=("order_id",),
)
ORDER_REVIEWS = Table(
    "order_reviews",
    (
        Field("review_id"),
        Field("order_id"),
        Field("review_score", U8),
        Field("review_comment_title", optional=True),
        Field("review_comment_message", optional=True),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
    key=("review_id", "order_id"),
    sort_by=("order_id", "review_id"),
)
ORDER_PAYMENTS = Table(
    "order_payments",
    (
        Field("order_id"),
        Field("payment_sequential", U8),
        Field("payment_type"),
        Field("payment_installments", U8),
        Field("payment_value", DECIMAL),
    ),
    key=("order_id", "payment_sequential"),
    sort_by=("order_id",),
)
PRODUCTS = Table(
    "products",
    (
        Field("product_id"),
        Field("product_category_name", optional=True),
        Field("product_name_lenght", U16, optional=True),
        Field("product_description_lenght", U16, optional=True),
        Field("product_photos_qty", U8, optional=True),
        Field("product_weight_g", U32, optional=True),
        Field("product_length_cm", U8, optional=True),
        Field("product_height_cm", U8, optional=True),
        Field("product_width_cm", U8, optional=True),
    ),
    key=("product_id",),
    sort_by=("product_id",),
)
SELLERS = Table(
    "sellers",
    (
        Field("seller_id"),
        Field("seller_zip_code_prefix"),
        Field("seller_city"),
        Field("seller_state"),
    ),
    key=("seller_id",),
    sort_by=("seller_id",),
)
GEOLOCATION = Table(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix"),
        Field("geolocation_lat", DECIMAL),
        Field("geolocation_lng", DECIMAL),
        Field("geolocation_city"),
        Field("geolocation_state"),
    ),
    key=(),
    sort_by=("geolocation_zip_code_prefix",),
)
CATEGORY_TRANSLATION = Table(
    "category_translation",
    (Field("product_category_name"), Field("product_category_name_english")),
    key=("product_category_name",),
    sort_by=("product_category_name",),
)
MQL = Table(
    "mql",
    (
        Field("mql_id"),
        Field("first_contact_date", TIME, optional=True),
        Field("landing_page_id"),
        Field("origin", optional=True),
    ),
    key=("mql_id",),
    sort_by=("mql_id",),
)
CLOSED_DEALS = Table(
    "closed_deals",
    (
        Field("mql_id"),
        Field("seller_id"),
        Field("sdr_id"),
        Field("sr_id"),
        Field("won_date", TIME, optional=True),
        Field("business_segment", optional=True),
        Field("lead_type", optional=True),
        Field("lead_behaviour_profile", in_core=False),
        Field("has_company", in_core=False),
        Field("has_gtin", in_core=False),
        Field("average_stock", in_core=False),
        Field("business_type", optional=True),
        Field("declared_product_catalog_size", in_core=False),
        Field("declared_monthly_revenue", DECIMAL, optional=True),
    ),
    key=("mql_id",),
    sort_by=("mql_id",),
)

# In load order.
TABLES = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDER_PAYMENTS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
    MQL,
    CLOSED_DEALS,
)
TABLES_BY_NAME = {table.name: table for table in TABLES}
