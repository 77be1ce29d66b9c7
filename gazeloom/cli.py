"""Command-line interface. See ``python -m gazeloom --help``."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gazeloom.jobs.refresh import FeatureRefresh
from gazeloom.jobs.study import run_study
from gazeloom.plans.catalog import QUERIES
from gazeloom.runtime import work_files
from gazeloom.session import build_session
from gazeloom.sources.store import publish
from gazeloom.streaming import feed
from gazeloom.streaming.exports import LiveExportFeatures, LiveExports, watch_exports

FEED_JOBS = {
    "pupils": feed.LivePupils,
    "fixations": feed.LiveFixations,
    "features": feed.LiveFeatures,
    "tracking-loss": feed.LiveTrackingLoss,
}


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = QUERIES[options.name](spark, options.data_dir)
    return (
        publish(result, options.output_dir, options.name)
        if options.output_dir
        else result
    )


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    questionnaire_path = options.questionnaires
    post_path = options.post_sheet
    questionnaires = (
        {"pre": questionnaire_path, "post": post_path}
        if post_path
        else questionnaire_path
    )
    result = run_study(
        spark, options.export_dir, questionnaires, options.output_dir, strict=True
    )
    return result.groupBy("split", "default_rmse", "tuned_rmse").count()


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return FeatureRefresh(
        spark.read.parquet(options.sample_table), options.output_dir
    ).catch_up(options.before)


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = (LiveExportFeatures if options.features else LiveExports)(
        spark, options.output_dir, options.export_dir
    )
    job.run(watch_exports(spark, options.export_dir), options.every)
    return job.result()


def _run_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = FEED_JOBS[options.job](spark, options.output_dir)
    job.run(feed.read_feed_stream(spark, options.feed_dir), options.every)
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gazeloom", description="Eye-tracking analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or local[*]",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-dir", help="also write the result as a table in this folder"
    )
    query_parser.set_defaults(run=_run_query)

    study_parser = subparsers.add_parser(
        "study", help="run or resume the whole study on folders of raw files"
    )
    study_parser.add_argument("export_dir")
    study_parser.add_argument(
        "questionnaires",
        help="a folder with the subfolders pre and post, or the pre sheet",
    )
    study_parser.add_argument(
        "post_sheet", nargs="?", help="the post sheet, if the pre sheet is named"
    )
    study_parser.add_argument("output_dir")
    study_parser.set_defaults(run=_run_study)

    refresh_parser = subparsers.add_parser(
        "refresh", help="bring a stored feature table up to date, month by month"
    )
    refresh_parser.add_argument("sample_table")
    refresh_parser.add_argument("output_dir")
    refresh_parser.add_argument(
        "--before",
        type=datetime.date.fromisoformat,
        default=datetime.datetime.now(datetime.UTC).date().replace(day=1),
        help="apply the months that start before this day; by default all that have ended",
    )
    refresh_parser.set_defaults(run=_run_refresh)

    watch_parser = subparsers.add_parser(
        "watch", help="append new export files to a stored sample table"
    )
    watch_parser.add_argument("export_dir")
    watch_parser.add_argument("output_dir")
    watch_parser.add_argument(
        "--features", action="store_true", help="also keep the feature table current"
    )
    watch_parser.set_defaults(run=_run_watch)

    feed_parser = subparsers.add_parser(
        "feed", help="keep a stored table current from a folder of live Parquet samples"
    )
    feed_parser.add_argument("job", choices=FEED_JOBS)
    feed_parser.add_argument("feed_dir")
    feed_parser.add_argument("output_dir", help="each job needs a folder of its own")
    feed_parser.set_defaults(run=_run_feed)

    for subparser in (watch_parser, feed_parser):
        subparser.add_argument(
            "--every",
            help='keep going at an interval such as "1 minute"; by default stop when done',
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gazeloom").setLevel(logging.INFO)
    with work_files():
        options.run(build_session(options.master), options).show()
