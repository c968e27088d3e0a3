"""Reference SQL implementations of each result, used to test the Spark jobs and not optimized for scale.

The statements use the DuckDB dialect and live in an ``sql`` directory next to the corresponding code. They read views
named ``raw_<table>`` and any other statements declared in their ``-- uses:`` header lines.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"

# Statements are named after their jobs. Streaming jobs map to the batch statement that matches their final output.
_STREAM_RESULTS = {
    "stream_sentiment_mart": "mart_review_sentiment",
    "stream_daily_topics": "daily_topics",
    "stream_overdue_orders": "overdue_orders",
    "stream_late_order_reviews": "late_delivery_alerts",
    "stream_seller_scorecard": "seller_scorecard",
}


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return [*_load_sql_sources(), *_STREAM_RESULTS]


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    lines = _load_sql_sources()[name].splitlines()
    direct_deps = [
        dep
        for line in lines
        if line.startswith(_USES_PREFIX)
        for dep in line.removeprefix(_USES_PREFIX).split()
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for the result ``name``, with its dependencies as CTEs."""
    name = _STREAM_RESULTS.get(name, name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_sources()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
