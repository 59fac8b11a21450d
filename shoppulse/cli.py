"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from inspect import Parameter
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shoppulse.batch import archive, ingest, item_activity, publish, visitor_memory
from shoppulse.functions.time import HOUR
from shoppulse.models import (
    click_fraud,
    forecast,
    propensity,
    recommendations,
    segments,
)
from shoppulse.plans.catalog import all_plans
from shoppulse.sinks.tables import read_output
from shoppulse.sources.feeds import TYPED_FEEDS, Feed
from shoppulse.streaming import (
    guard,
    items,
    ledger,
    logins,
    marketing,
    orders,
    sequences,
    traffic,
    urls,
)
from shoppulse.streaming.job import SOURCE_FORMATS, Mode, Source, StreamJob

STREAM_JOBS = (
    items.hot_items,
    sequences.purchase_paths,
    traffic.page_views,
    traffic.page_views_sharded,
    traffic.page_views_on_time,
    traffic.unique_visitors,
    traffic.unique_visitors_approx,
    traffic.unique_visitors_bitmap,
    traffic.unique_visitors_running,
    traffic.visit_sessions,
    traffic.dedup_behavior,
    urls.ingest_access_log,
    urls.hot_urls,
    urls.hot_url_revisions,
    urls.url_counts,
    urls.late_requests,
    marketing.ingest_market_events,
    marketing.channel_behavior,
    marketing.channel_behavior_wall_clock,
    marketing.province_ad_clicks,
    ledger.window_ledger,
    guard.guard_clock,
    logins.login_fail_bursts,
    logins.login_fail_pairs,
    logins.login_fail_pattern,
    logins.login_pattern_on_time,
    logins.login_spraying_addresses,
    orders.order_timeouts,
    orders.order_payment_status,
    orders.order_state,
    orders.pay_receipt_join,
    orders.reconcile_payments,
    orders.watch_order_feeds,
)

BATCH_JOBS = (
    ingest.receive_files,
    ingest.load_csv_feed,
    ingest.load_access_log,
    ingest.load_delivery,
    ingest.repair_quarantined,
    ingest.quarantine_lines,
    ingest.gate_files,
    archive.track_open_transactions,
    item_activity.merge_item_activity,
    publish.backfill_hot_items,
    publish.publish_ranking_report,
    publish.publish_alerts,
    publish.route_order_outputs,
    publish.close_books,
    publish.store_audiences,
    visitor_memory.mark_returning_visitors,
    click_fraud.train_click_fraud,
    click_fraud.score_click_fraud,
    propensity.train_purchase_propensity,
    propensity.score_purchase_propensity,
    recommendations.recommend_items,
    segments.segment_visitors,
    forecast.forecast_page_views,
)

FEEDS = {feed.table: feed for feed in TYPED_FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv` on the current Spark session, or on a new one."""
    options = build_parser().parse_args(argv)
    options.run(SparkSession.builder.appName("shoppulse").getOrCreate(), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shoppulse", description="Event analytics for an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.set_defaults(run=_run_stream)
    _add_jobs(stream_parser, STREAM_JOBS, _build_stream_parser())

    batch_parser = subparsers.add_parser(
        "batch", help="run a job that loads, publishes or trains"
    )
    batch_parser.set_defaults(run=_run_batch)
    _add_jobs(batch_parser, BATCH_JOBS, _build_result_parser())

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query_parser.set_defaults(run=_run_batch)
    _add_jobs(query_parser, all_plans(), _build_result_parser())

    show_parser = subparsers.add_parser(
        "show", parents=[_build_result_parser()], help="show a job's output"
    )
    show_parser.add_argument("path", help="the folder of one output table")
    show_parser.add_argument(
        "--day", type=date.fromisoformat, help="only this shop day, as 2024-03-04"
    )
    show_parser.set_defaults(run=_run_batch, job=read_output)
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--output", required=True, help="folder for the job's tables and checkpoint")
    add(
        "--format",
        choices=SOURCE_FORMATS,
        default="parquet",
        help="format of the inputs",
    )
    add(
        "--mode",
        choices=list(map(str, Mode)),
        default=Mode.FINISH,
        help="how the run ends",
    )
    add(
        "--max-delay-s",
        type=int,
        help="wait this long for late events, not until the input ends",
    )
    add(
        "--max-lead-s",
        type=int,
        default=HOUR,
        help="distrust events dated this far ahead",
    )
    add(
        "--files-per-batch",
        type=int,
        help="read at most this many files in a micro-batch",
    )
    add(
        "--trigger-s",
        type=int,
        default=10,
        help="seconds between micro-batches when following",
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )
    return parser


def _add_jobs(
    parser: argparse.ArgumentParser,
    jobs: Sequence[Callable],
    parent_parser: argparse.ArgumentParser,
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for job in jobs:
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__,
            parents=[parent_parser],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(job_parser, parameter)


def _add_parameter(parser: argparse.ArgumentParser, parameter: Parameter) -> None:
    param_type = parameter.annotation
    default = parameter.default
    if param_type in (SparkSession, StreamJob):
        return
    if param_type in (Source, DataFrame):
        parser.add_argument(_to_cli_flag(parameter.name), required=True, metavar="PATH")
    elif param_type is Feed:
        parser.add_argument(
            _to_cli_flag(parameter.name), choices=FEEDS, default=default.table
        )
    elif default is None:
        parser.add_argument(_to_cli_flag(parameter.name), type=get_args(param_type)[0])
    elif dataclasses.is_dataclass(param_type):
        for name, value in dataclasses.asdict(default).items():
            parser.add_argument(
                _to_cli_flag(name), type=type(value), default=value, help=f"({value})"
            )
    elif param_type is bool:
        parser.add_argument(_to_cli_flag(parameter.name), action="store_true")
    elif default is Parameter.empty:
        parser.add_argument(
            _to_cli_flag(parameter.name), type=param_type, required=True
        )
    else:
        parser.add_argument(
            _to_cli_flag(parameter.name),
            type=param_type,
            default=default,
            help=f"({default})",
        )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _resolve_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    """Build the selected job's keyword arguments, excluding `StreamJob` and `Source` parameters."""

    def resolve_argument(name: str, param_type: type) -> object:
        if param_type is SparkSession:
            return spark
        if param_type is DataFrame:
            return read_output(spark, getattr(options, name))
        if param_type is Feed:
            return FEEDS[getattr(options, name)]
        if dataclasses.is_dataclass(param_type):
            return param_type(
                *(
                    getattr(options, field.name)
                    for field in dataclasses.fields(param_type)
                )
            )
        return getattr(options, name)

    param_types = _parameter_types(options.job).items()
    return {
        name: resolve_argument(name, param_type)
        for name, param_type in param_types
        if param_type not in (StreamJob, Source)
    }


def _parameter_types(job: Callable) -> dict[str, type]:
    return {
        name: param.annotation
        for name, param in inspect.signature(job).parameters.items()
    }


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    sources = (
        Source(getattr(options, name), options.format, options.files_per_batch)
        for name, param_type in _parameter_types(options.job).items()
        if param_type is Source
    )
    timing_args = options.max_delay_s, options.trigger_s, options.max_lead_s
    job = StreamJob(spark, options.output, options.mode, *timing_args)
    job.run(options.job, *sources, **_resolve_job_arguments(spark, options))


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.job(**_resolve_job_arguments(spark, options))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
