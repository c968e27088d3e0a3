"""Tests for scratch paths, Spark session configuration and parallel job execution."""

from types import SimpleNamespace

import pytest

from parcelvoice.session import (
    DEFAULTS,
    run_in_parallel,
    configure_session,
    make_scratch_path,
)
from tests.support import settings


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: "".join(dirs),
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://example/shared/"}
    )
    first = make_scratch_path(session, "x")
    second = make_scratch_path(session, "x")
    assert first.startswith("hdfs://example/shared/x-") and first != second


def test_only_local_session_falls_back_to_temp_dir():
    assert make_scratch_path(make_fake_session("local[2]", {}), "x").startswith("/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            make_scratch_path(make_fake_session(master, {}), "x")


def test_user_settings_override_defaults(spark):
    overrides = {
        name: "false" if default == "true" else "7"
        for name, default in DEFAULTS.items()
    }
    with settings(spark, overrides):
        assert {
            name: configure_session(spark).conf.get(name) for name in DEFAULTS
        } == overrides


def test_unset_settings_use_defaults(spark):
    session = configure_session(spark.newSession())
    assert {name: session.conf.get(name) for name in DEFAULTS} == DEFAULTS


def test_local_session_defaults_to_one_shuffle_partition_per_core(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, "200")
    assert configure_session(session).conf.get(conf_key) == "200"
    session.conf.unset(conf_key)
    assert (
        int(configure_session(session).conf.get(conf_key))
        == spark.sparkContext.defaultParallelism
    )


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            lambda divisor: results.append(spark.range(6 // divisor).count()),
            [0, 2, 3],
        )
    assert sorted(results) == [2, 3]
