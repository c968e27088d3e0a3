"""Compare jobs with their SQL or brute-force references on sample and dirty data, and run all jobs on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelvoice import catalog, plain_sql
from tests.brute_force import Drops
from tests.support import assert_same_rows, run_named_sql, rows

JOBS = catalog.get_jobs()
SQL_JOBS = [name for name in JOBS if name in plain_sql.names()]
ARCHIVE_JOBS = [name for name in JOBS if hasattr(Drops, name)]

# These jobs return a fixed number of rows regardless of input. All others return no rows for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "daily_refresh": 26,
    "table_refresh": 26,
    "lake_to_staging": 11,
    "transform_to_core": 11,
    "strict_core_load": 11,
    "build_marts": 4,
    "column_sizes": 70,
    "column_profile": 70,
    "duplicate_key_audit": 10,
    "orphan_key_audit": 11,
    "lexicon_term_hits": 27,
    "score_drivers": 7,
}

# Force large-scale query plans for the dirty data: disable auto-broadcast joins and split skewed partitions.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since single-threaded query planning dominates at this data size."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        params["data"]: request.getfixturevalue(params["data"])
        for params in selected_params
    }
    large_input_session = spark.newSession()
    for name, value in LARGE_INPUT_CONF.items():
        large_input_session.conf.set(name, value)

    def run_job(job: str, data: str):
        return JOBS[job](
            large_input_session if data == "untidy_dir" else spark, data_dirs[data]
        ).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (params["job"], params["data"]): pool.submit(run_job, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "untidy_dir"])
@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_plain_sql(request, results, job, data):
    actual = results[job, data].result()
    expected = run_named_sql(request.getfixturevalue(data), job)
    assert expected.num_rows > 0
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data", ["sample_dir", "untidy_dir"])
@pytest.mark.parametrize("job", ARCHIVE_JOBS)
def test_job_matches_brute_force(request, results, job, data):
    expected = list(getattr(Drops(request.getfixturevalue(data)), job)())
    assert expected
    assert_same_rows(results[job, data].result(), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables(results, job, data):
    result = results[job, data].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
    metrics = result.drop_columns(
        [name for name in result.column_names if name == "position"]
    )
    assert not any(
        value for row in rows(metrics) for value in row if not isinstance(value, str)
    )
