"""Register warehouse tables as SQL views for analysts and dashboards."""

from __future__ import annotations

from parcelvoice.sources import files
from parcelvoice.sources.warehouse import (
    ANALYTICS,
    AUDIT,
    CORE,
    HISTORY,
    QUARANTINE,
    STAGING,
    Warehouse,
)

PUBLISHED_LAYERS = (STAGING, CORE, ANALYTICS, QUARANTINE, HISTORY, AUDIT)


def _list_committed_tables(warehouse: Warehouse, layer: str) -> list[str]:
    names = filter(
        str.isidentifier, files.list_names(warehouse.spark, warehouse.path(layer))
    )
    return sorted(
        name
        for name in names
        if warehouse.has(layer, name) or warehouse.has(layer, f"{name}/batch_id=0")
    )


def publish_views(warehouse: Warehouse) -> list[str]:
    """Register each committed table in the session catalog as ``<layer>.<table>`` and return the view names.

    The views read the table folders directly, so they own no data and reflect every refresh, merge and micro-batch.
    """
    spark, view_names = warehouse.spark, []
    for layer in PUBLISHED_LAYERS:
        for name in _list_committed_tables(warehouse, layer):
            table_path = files.qualify_path(spark, warehouse.path(layer, name)).replace(
                "`", "``"
            )
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.`{name}` AS SELECT * FROM parquet.`{table_path}`"
            )
            view_names.append(f"{layer}.{name}")
    return view_names
