"""Convert string-typed staging rows to typed core rows."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import cache, reduce
from threading import Lock
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.functions.conversions import (
    empty_to_null,
    is_digits,
    parse_value,
    cast_within_range,
)
from parcelvoice.operators.columns import with_columns_evaluated_once
from parcelvoice.schema import TABLES_BY_NAME, TEXT, Field, Table
from parcelvoice.session import materialize

VIOLATIONS_TYPE = (
    "array<struct<column_name: string, raw_value: string, reason: string>>"
)


class Layer(dict):
    """A mapping of table names to the DataFrames of one layer, loaded lazily on first access."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(TABLES_BY_NAME[name]))

    def replacing(self, **overrides: DataFrame) -> Layer:
        """Return a view of this layer with the given tables overridden."""
        return Layer(
            lambda table: (
                overrides[table.name] if table.name in overrides else self[table.name]
            )
        )

    def derived(self, build: Callable[[Layer], DataFrame]) -> DataFrame:
        """Apply ``build`` to this layer, to derive an intermediate table shared by several outputs."""
        return build(self)


class CachedLayer(Layer):
    """A layer for outputs built concurrently: each derived table is materialized once, on first access."""

    def __init__(self, layer: Layer):
        super().__init__(lambda table: layer[table.name])
        self._derived, self._locks = {}, {}

    def derived(self, build: Callable[[Layer], DataFrame]) -> DataFrame:
        with self._locks.setdefault(build, Lock()):
            if build not in self._derived:
                self._derived[build] = materialize(
                    build(self), "shared-step", compact=True
                )
            return self._derived[build]


@cache
def _parsers(table: Table) -> dict[str, Column]:
    return {
        f"parsed_{field.name}": parse_value(F.col(field.name), field.kind)
        for field in table.typed_fields
    }


def _core_value(field: Field) -> Column:
    """Return the typed value from the raw and ``_parsers`` columns, or null if it is missing or cannot be converted."""
    if field.kind != TEXT:
        return cast_within_range(F.col(f"parsed_{field.name}"), field.kind)
    return empty_to_null(F.col(field.name)) if field.optional else F.col(field.name)


def _is_invalid(field: Field) -> Column:
    is_null = _core_value(field).isNull()
    return (
        is_null & (F.coalesce(field.name, F.lit("")) != "")
        if field.optional
        else is_null
    )


@cache
def _core_columns(table: Table) -> tuple[Column, ...]:
    return tuple(_core_value(field).alias(field.name) for field in table.core_fields)


@cache
def _is_rejected(table: Table) -> Column:
    return reduce(operator.or_, map(_is_invalid, table.typed_fields), F.lit(False))


@cache
def _collect_violations(table: Table) -> Column:
    def build_violation(field: Field) -> Column:
        raw_value = F.coalesce(field.name, F.lit(""))
        reason = F.when(raw_value == "", "missing")
        if field.kind.is_whole:
            reason = reason.when(is_digits(raw_value), "too_large")
        return F.when(
            _is_invalid(field),
            F.struct(F.lit(field.name), raw_value, reason.otherwise("unreadable")),
        )

    return F.array_compact(F.array(*map(build_violation, table.typed_fields))).cast(
        VIOLATIONS_TYPE
    )


def to_core(
    staging_df: DataFrame,
    table: Table,
    on_error: Literal["reject", "null", "raise"] = "reject",
    kept: Sequence[str] = (),
) -> DataFrame:
    """Cast a batch or streaming staging table to its core schema. Nothing is trimmed or deduplicated.

    If a value cannot be converted, ``on_error`` either drops the row, leaving it to ``rejected_rows`` (``reject``),
    sets the value to null (``null``), or fails the job with the table, column and value (``raise``). Columns outside
    the core schema are dropped unless listed in ``kept``.
    """
    df = with_columns_evaluated_once(staging_df, _parsers(table))
    if on_error == "reject":
        df = df.filter(~_is_rejected(table))
    elif on_error == "raise":
        message = F.concat(
            F.lit(f"Cannot convert a row of {table.name}: "),
            F.to_json(_collect_violations(table)),
        )
        df = df.filter(F.assert_true(~_is_rejected(table), message).isNull())
    elif on_error != "null":
        raise ValueError(
            f"on_error must be 'reject', 'null' or 'raise', not {on_error!r}"
        )
    return df.select(*kept, *_core_columns(table))


def rejected_rows(staging_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that ``to_core`` rejects, with their raw values and an ``offences`` array of violations."""
    rejected_df = with_columns_evaluated_once(staging_df, _parsers(table)).filter(
        _is_rejected(table)
    )
    return rejected_df.select(
        *staging_df.columns, _collect_violations(table).alias("offences")
    )


def build_core_layer(staging: Layer) -> Layer:
    """Build the core layer as a view over a staging layer."""
    return Layer(lambda table: to_core(staging[table.name], table))
