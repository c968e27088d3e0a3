"""Add expensive columns without re-evaluating their expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns like ``withColumns``, avoiding two performance problems with large expressions.

    Predicate pushdown copies a projected expression into the filter, once per reference. Spark cannot push a filter
    below the generator that yields the column. Filters on the other columns are still pushed down to the scan.

    Whole-stage codegen also inlines expressions into one method, and the JVM does not JIT-compile methods over 8000
    bytes, making them four times slower. Listing an expression twice triggers subexpression elimination, which
    evaluates it once in a separate method.
    """
    if not columns:
        return df
    duplicate_cols = {f"{name}_again": column for name, column in columns.items()}
    temp_cols = {
        f"_{name}": column for name, column in {**columns, **duplicate_cols}.items()
    }
    fields = ", ".join(f"`{temp_name}` AS `{temp_name[1:]}`" for temp_name in temp_cols)
    return (
        df.withColumns(temp_cols)
        .selectExpr("*", f"inline(array(struct({fields})))")
        .drop(*temp_cols, *duplicate_cols)
    )
