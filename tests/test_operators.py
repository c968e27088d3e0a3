"""Check joins, running totals, medians and spatial search against brute force, and test their skew handling."""

import random
import re
import statistics
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parcelvoice.operators import marts
from parcelvoice.operators.core import Layer
from parcelvoice.operators.joins import (
    count_copies,
    expand_copies,
    expand_copies_sorted,
    join_lookup,
    join_counted_lookup,
    join_many_to_many,
)
from parcelvoice.operators.ordered import compute_exact_medians, compute_totals_as_of
from parcelvoice.operators.spatial import cluster_by_distance, add_nearest_site_distance
from parcelvoice.plans.analytics import DELIVERY, QUALITY, SENTIMENT
from parcelvoice.reports.delivery import late_order_causes
from parcelvoice.session import create_small_df
from parcelvoice.sources.tables import open_core
from parcelvoice.sources.warehouse import range_partition
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    max_partition_share,
    get_final_plan,
    haversine_km,
    settings,
)

MARTS = [
    marts.review_sentiment,
    marts.delivery_impact,
    marts.product_seller_quality,
    marts.regional_logistics,
]


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )


def test_lookup_join_against_aggregate_splits_skewed_key(spark, warehouse, hot):
    with settings(spark, LARGE_TABLE_CONF):
        key_counts = hot.groupBy("key").count()
        assert max_partition_share(hot.join(key_counts, "key", "left")) > 0.33
        assert max_partition_share(join_lookup(hot, key_counts, "key")) < 0.05


def test_colocated_lookup_join_reshuffles_only_for_skewed_key(spark, warehouse, hot):
    def join_and_deduplicate(df):
        return join_lookup(
            df, df.groupBy("key").count(), "key", "inner", colocate=True
        ).distinct()

    def count_shuffles(df) -> int:
        return (
            get_final_plan(join_and_deduplicate(df))
            .partition("Initial Plan")[0]
            .count("Exchange hashpartitioning")
        )

    with settings(spark, LARGE_TABLE_CONF):
        assert max_partition_share(join_and_deduplicate(hot)) < 0.05
        assert count_shuffles(hot.filter("key != 0")) == count_shuffles(hot) - 1


def test_range_partition_splits_identical_rows(spark, hot):
    with settings(spark, LARGE_TABLE_CONF):
        assert max_partition_share(range_partition(hot.select("key"), ["key"])) < 0.1


def test_expand_copies_balances_partitions(spark):
    with settings(spark, LARGE_TABLE_CONF):
        df = expand_copies(
            create_small_df(
                spark, [("a", 30_001), ("b", 100), ("c", 1)], "key string, copies long"
            ),
            "key",
            100,
        )
        assert_same_rows(
            df.groupBy("key").count(), [("a", 30_001), ("b", 100), ("c", 1)]
        )
        assert max_partition_share(df) < 0.1


def test_expand_copies_does_not_coalesce_small_input_into_one_partition(spark):
    df = expand_copies(
        create_small_df(spark, [("a", 30_000)], "key string, copies long"), "key", 100
    )
    assert max_partition_share(df) < 0.25


def test_expand_copies_sorted_orders_rows_and_balances_partitions(spark):
    with settings(spark, LARGE_TABLE_CONF):
        counts = create_small_df(
            spark, [("c", 1), ("b", 30_001), ("a", 100)], "key string, copies long"
        )
        df = expand_copies_sorted(counts, ["key"], 100)
        assert (
            "".join(row.key for row in df.collect()) == "a" * 100 + "b" * 30_001 + "c"
        )
        assert max_partition_share(df) < 0.1


def test_many_to_many_join_splits_key_skewed_on_both_sides(spark):
    left, right = (
        spark.range(size).selectExpr("if(id < 10, id, 0) AS key", f"id AS n{size}")
        for size in (200, 300)
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join_many_to_many(left, right, "key", rows_per_slice=20)
        assert max_partition_share(joined_df) < 0.1
        assert_same_rows(joined_df, left.join(right, "key"))


def test_order_with_many_carrier_handoffs_and_items_avoids_quadratic_runtime(spark):
    size = 200_000
    ts = "timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, int(id))"
    columns = (
        "'' AS order_id",
        "'s' AS seller_id",
        f"{ts} shipping_limit_date",
        f"{ts} order_delivered_carrier_date",
    )
    start_time = time.monotonic()
    lines = marts.seller_order_lines(
        Layer(lambda _: spark.range(size).selectExpr(*columns))
    )
    assert lines.collect() == [("", "s", size**2, size * (size - 1) // 2)]
    # Comparing all pairs would take over twenty minutes.
    assert time.monotonic() - start_time < 120


@pytest.mark.parametrize("mart, most", [(SENTIMENT, 15), (DELIVERY, 6), (QUALITY, 17)])
def test_stored_marts_shuffle_output_rows_once(spark, sample_dir, mart, most):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(
            expand_copies_sorted(mart.build(open_core(spark, sample_dir)), mart.sort_by)
        )
    exchanges = re.findall(r"- Exchange .*", plan.partition("Initial Plan")[0])
    assert (
        len(exchanges) <= most
        and sum("_done" in exchange for exchange in exchanges) == 1
    )


def test_quality_mart_scans_items_and_reviews_once(spark, sample_dir):
    core = open_core(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tracked = {
        name: core[name].mapInArrow(count_rows, core[name].schema)
        for name in ("order_items", "order_reviews")
    }
    # Orders with three or more carrier handoffs would trigger another scan of their items.
    orders = core["orders"].dropDuplicates(["order_id"])
    marts.product_seller_quality(core.replacing(orders=orders, **tracked)).write.format(
        "noop"
    ).mode("append").save()
    assert rows_read.value == sum(core[name].count() for name in tracked)


def test_counted_join_matches_plain_left_join(spark):
    left = create_small_df(
        spark, [("a", 1), ("a", 1), ("b", 2), ("", 3), (None, 4)], "key string, x int"
    )
    right = create_small_df(
        spark,
        [("a", 5), ("a", 5), ("a", None), ("", 6), (None, 7)],
        "key string, y int",
    )
    joined_df = join_counted_lookup(
        count_copies(left, "key", "x"), count_copies(right, "key", "y"), "key"
    )
    assert_same_rows(expand_copies(joined_df, "key"), left.join(right, "key", "left"))


@pytest.mark.parametrize("accuracy", [20, 50_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        f"size {size}": [rng.expovariate(1) for _ in range(size)]
        for size in (1, 2, 3, 4, 41, 5000, 5001)
    }
    groups |= {
        "ties": [1.0] * 50 + [2.0] * 50,
        "far apart": [-90.0] * 600 + [rng.random() for _ in range(600)],
    }
    pairs = ((key, value) for key, values in groups.items() for value in values)
    df = create_small_df(spark, pairs, "key string, x double")
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_medians(df.repartition(5), "key", ["x"], accuracy), expected
    )


def test_as_of_totals_include_only_strictly_earlier_events(spark):
    rng = random.Random(2)

    def sample_key_ts():
        return rng.choice("aab"), datetime(2023, 1, 1) + timedelta(
            days=rng.randrange(0, 200, 3)
        )

    events = [(*sample_key_ts(), rng.randint(1, 5)) for _ in range(300)]
    probes = [sample_key_ts() for _ in range(200)]
    probes.append(("unseen", datetime(2024, 1, 1)))
    totals = compute_totals_as_of(
        create_small_df(spark, probes, "key string, at timestamp_ntz"),
        create_small_df(spark, events, "key string, at timestamp_ntz, score int"),
        ["key"],
        "at",
        ["score"],
    )
    expected = [
        (key, ts, sum(score for k, t, score in events if k == key and t < ts))
        for key, ts in set(probes)
    ]
    assert_same_rows(totals, expected)


def generate_random_points(rng, count, lat, lng, degrees):
    points = (
        (lat + rng.uniform(-degrees, degrees), lng + rng.uniform(-degrees, degrees))
        for _ in range(count)
    )
    return [(max(-90.0, min(90.0, y)), (x + 180) % 360 - 180) for y, x in points]


@pytest.mark.parametrize("few", [12, 1000])
def test_nearest_site_distances_match_brute_force(spark, few):
    rng = random.Random(3)

    def make_points(*keys):
        dense_points = (
            generate_random_points(rng, 150, -23, -46, 1)
            + generate_random_points(rng, 60, 0, 180, 3)
            + generate_random_points(rng, 40, 0, 0, 89)
        )
        polar_points = [
            (key, *point)
            for key in keys
            for point in generate_random_points(rng, 3, 89, 0, 9)
        ]
        return [("crowded", *point) for point in dense_points] + polar_points

    points = make_points("quiet", "no sites")
    sites = make_points("quiet", "no places")
    schema = "key string, lat double, lng double"
    actual = add_nearest_site_distance(
        create_small_df(spark, points, schema),
        create_small_df(spark, sites, schema),
        "key",
        few,
    )
    distances = {
        point: [
            haversine_km(point[1:], site[1:]) for site in sites if site[0] == point[0]
        ]
        for point in points
    }
    assert_same_rows(
        actual,
        [
            (*point, min(candidates))
            for point, candidates in distances.items()
            if candidates
        ],
    )


@pytest.mark.parametrize("link_km", [40, 5])
def test_clusters_match_brute_force(spark, link_km):
    rng = random.Random(4)
    chain = [
        (10.0, (170 + step * link_km / 112 + 180) % 360 - 180) for step in range(250)
    ]
    coincident_points = [(90.0, 0.0), (90.0, 99.0), (-45.0, 7.0), (-45.0, 7.0)]
    points = (
        chain
        + generate_random_points(rng, 350, -23, -46, link_km / 12)
        + coincident_points
    )
    unvisited, expected = set(range(len(points))), set()
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                other
                for other in unvisited
                if haversine_km(points[member], points[other]) <= link_km
            }
            unvisited -= neighbours
            cluster += neighbours
        expected.add(frozenset(cluster))

    points_df = create_small_df(
        spark,
        ((n, *point) for n, point in enumerate(points)),
        "id int, lat double, lng double",
    )
    clusters = (
        cluster_by_distance(points_df, link_km)
        .groupBy("cluster")
        .agg(F.collect_list("id"))
        .collect()
    )
    assert sum(len(ids) for _, ids in clusters) == len(points)
    assert {frozenset(ids) for _, ids in clusters} == expected


@pytest.mark.parametrize("mart", MARTS)
def test_codegen_methods_stay_below_jit_size_limit(spark, untidy_dir, capsys, mart):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        mart(open_core(spark, untidy_dir)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("mart", MARTS)
def test_marts_need_no_python_udfs_cartesian_joins_or_broadcasts(
    spark, untidy_dir, mart
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(mart(open_core(spark, untidy_dir)))
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "Broadcast")
        if operator in plan
    ]


def test_status_filter_is_pushed_down_to_scan(spark, untidy_dir, capsys):
    marts.delivery_impact(open_core(spark, untidy_dir)).explain("formatted")
    assert "EqualTo(order_status,delivered)" in capsys.readouterr().out


def test_report_scans_only_required_tables(spark, untidy_dir):
    scanned_tables = {
        path.split("/")[-2]
        for path in late_order_causes(spark, untidy_dir).inputFiles()
    }
    assert scanned_tables == {"raw_orders.parquet", "raw_order_items.parquet"}
