"""CLI entry point: ``python -m parcelvoice list``, ``... run JOB DATA_DIR`` and ``... sql WAREHOUSE QUERY``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelvoice import catalog
from parcelvoice.plans.intake import ingest_to_staging, last_run_failed
from parcelvoice.plans.refresh import NoLoadableBatchError
from parcelvoice.session import get_session
from parcelvoice.sources.metastore import publish_views
from parcelvoice.sources.warehouse import Warehouse
from parcelvoice.streaming.runner import Pace

# Maps each job parameter that can be set from the command line to its flag.
JOB_FLAGS = {
    "warehouse_dir": "--warehouse",
    "run_id": "--run-id",
    "until": "--until",
    "pace": "--every",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelvoice", description="Customer-experience analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=catalog.get_jobs(), metavar="JOB")
    run_parser.add_argument(
        "data_dir",
        help="drop folders, a lake, raw tables or a warehouse, as the job needs",
    )
    run_parser.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        help="where tables are written (default: new scratch space)",
    )
    run_parser.add_argument(
        "--run-id", help="continue the refresh that was started under this name"
    )
    run_parser.add_argument(
        "--until",
        help="UTC date that ends a model's training data or a backfill's bulk load",
    )
    run_parser.add_argument(
        "--every",
        dest="pace",
        type=Pace,
        help="keep a stream running, for example '1 minute'",
    )

    sql_parser = subparsers.add_parser("sql", help="query a warehouse with Spark SQL")
    sql_parser.add_argument("warehouse_dir", metavar="WAREHOUSE")
    sql_parser.add_argument(
        "query", help="tables are named <layer>.<table>, such as core.orders"
    )

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else the top is printed",
        )
        subparser.add_argument(
            "--web-ui", action="store_true", help="serve Spark's web pages meanwhile"
        )
    return parser


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(40, truncate=60)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    job = catalog.get_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in JOB_FLAGS
        if getattr(args, name) is not None
    }
    if unsupported_flags := [
        JOB_FLAGS[name] for name in options if name not in parameters
    ]:
        parser.error(f"{args.job} does not take {', '.join(unsupported_flags)}")

    if "allow_empty" in parameters:
        options["allow_empty"] = False
    if job is ingest_to_staging:
        options.setdefault("until", None)
    try:
        result_df = job(
            get_session(f"parcelvoice {args.job}", args.web_ui),
            args.data_dir,
            **options,
        )
    except NoLoadableBatchError as error:
        print(error, file=sys.stderr)
        return 1
    _write_or_show(result_df, args.output)
    if job is ingest_to_staging:
        return int(last_run_failed(result_df))
    has_write_status = "warehouse_dir" in parameters and "status" in result_df.columns
    return int(has_write_status and not result_df.filter("status = 'failed'").isEmpty())


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if there is nothing to load or the job result reports a failed step."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("parcelvoice").setLevel(logging.INFO)
    if args.command == "run":
        return _run_job(parser, args)
    if args.command == "sql":
        spark = get_session("parcelvoice sql", args.web_ui)
        publish_views(Warehouse(spark, args.warehouse_dir))
        _write_or_show(spark.sql(args.query), args.output)
    else:
        print(
            "\n".join(
                f"{name}: {catalog.get_docstring_summary(job)}"
                for name, job in catalog.get_jobs().items()
            )
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
