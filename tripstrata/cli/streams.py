"""Streaming commands. Each stops after processing the available data unless `--interval` is set."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripstrata.cli.invocation import CommandContext, build_file_limit_options
from tripstrata.cli.options import (
    CommandGroup,
    folder,
    log,
    option,
    tables,
    combine_options,
)
from tripstrata.schemas import BRONZE, FARES_TOPIC, LAKE_BRONZE, TRIP_FILE
from tripstrata.sources.arrivals import read_parquet_stream
from tripstrata.sources.layers import LAYERS
from tripstrata.sources.log import Log
from tripstrata.sources.swaps import SwapManager
from tripstrata.sources.tables import ParquetTable
from tripstrata.streaming import loads, monitors, trips
from tripstrata.streaming.sinks import StreamRun

commands = CommandGroup()

_RUN_OPTIONS = combine_options(
    folder("progress", "where the stream keeps its progress and resumes from"),
    option(
        "--interval",
        help='keep running, with a micro-batch every "30 seconds" for example',
    ),
    option(
        "--batch-limit",
        type=int,
        help="the most files, or broker records, in a micro-batch",
    ),
)
_TARGET = folder("target", "where the result is written")


def _make_stream_run(ctx: CommandContext) -> StreamRun:
    return StreamRun(ctx.args.progress, ctx.args.interval)


def _open_log(ctx: CommandContext) -> Log:
    return ctx.log(ctx.args.batch_limit)


def _read_record_stream(ctx: CommandContext) -> DataFrame:
    return _open_log(ctx).stream(ctx.args.topic)


def _arrivals(ctx: CommandContext, schema: StructType, **options: str) -> DataFrame:
    options |= build_file_limit_options(ctx.args.batch_limit)
    return read_parquet_stream(ctx.spark, ctx.args.source, schema, **options)


@commands.add("stream-run", log(), tables(*LAYERS), _RUN_OPTIONS)
def chain(ctx: CommandContext) -> None:
    """Stream the log into bronze, and update silver and gold after each micro-batch."""
    loads.stream_chain(
        _open_log(ctx), ctx.args.topic, ctx.layers(), _make_stream_run(ctx)
    ).awaitTermination()


@commands.add("stream-bronze", log(), tables("bronze"), _RUN_OPTIONS)
def bronze(ctx: CommandContext) -> None:
    """Stream raw trip records from the log into a dedicated bronze table."""
    query = loads.stream_bronze(
        _open_log(ctx), ctx.args.topic, ctx.table("bronze"), _make_stream_run(ctx)
    )
    query.awaitTermination()


@commands.add("stream-lake", log(FARES_TOPIC), _TARGET, _RUN_OPTIONS)
def lake(ctx: CommandContext) -> None:
    """Stream raw fare messages from the log into the lake's bronze folder."""
    query = loads.stream_lake_bronze(
        _open_log(ctx), ctx.args.topic, ctx.args.target, _make_stream_run(ctx)
    )
    query.awaitTermination()


@commands.add("stream-silver", log(), tables("checkpoints"), _TARGET, _RUN_OPTIONS)
def silver(ctx: CommandContext) -> None:
    """Stream log records into typed trips, starting from the batch load's committed offsets."""
    topic = ctx.args.topic
    checkpoints = ctx.table("checkpoints")
    target = ctx.args.target
    loads.stream_silver(
        _open_log(ctx), topic, checkpoints, target, _make_stream_run(ctx)
    ).awaitTermination()


@commands.add(
    "stream-gold",
    folder("source", "where bronze rows land"),
    tables("gold"),
    _RUN_OPTIONS,
)
def gold(ctx: CommandContext) -> None:
    """Update the daily gold metrics as bronze rows arrive.

    Maintenance rewrites bronze rows into new files, so aggregation then restarts with a new checkpoint.
    """
    swap_count = SwapManager(ctx.spark, ctx.args.source).count()
    stream_run = (
        _make_stream_run(ctx).within(f"after-swap-{swap_count}")
        if swap_count
        else _make_stream_run(ctx)
    )
    bronze_df = _arrivals(ctx, BRONZE, recursiveFileLookup="true")
    loads.stream_gold(bronze_df, ctx.table("gold"), stream_run).awaitTermination()


@commands.add(
    "stream-files",
    folder("source", "where trip files land"),
    _TARGET,
    folder("manifest", "where it is noted what was stored"),
    _RUN_OPTIONS,
)
def files(ctx: CommandContext) -> None:
    """Ingest trip files exactly once as they land, and record them in a manifest."""
    target = ParquetTable(ctx.spark, ctx.args.target, loads.LANDED_TRIPS)
    manifest = ParquetTable(ctx.spark, ctx.args.manifest, loads.MANIFEST_ENTRIES)
    loads.stream_files(
        _arrivals(ctx, TRIP_FILE), target, manifest, _make_stream_run(ctx)
    ).awaitTermination()


@commands.add("stream-distinct-trips", log(), _TARGET, _RUN_OPTIONS)
def distinct_trips(ctx: CommandContext) -> None:
    """Stream deduplicated trips into the target table."""
    target = ParquetTable(ctx.spark, ctx.args.target, trips.DISTINCT_TRIPS)
    trips.stream_distinct_trips(
        _read_record_stream(ctx), target, _make_stream_run(ctx)
    ).awaitTermination()


@commands.add("stream-refunds", log(), _TARGET, _RUN_OPTIONS)
def refunds(ctx: CommandContext) -> None:
    """Report charges that are reversed within an hour."""
    trips.stream_refund_pairs(
        _read_record_stream(ctx), ctx.args.target, _make_stream_run(ctx)
    ).awaitTermination()


@commands.add(
    "stream-fares",
    folder("source", "where raw fare messages land"),
    _TARGET,
    _RUN_OPTIONS,
)
def fares(ctx: CommandContext) -> None:
    """Track each trip's first and current fare."""
    target = trips.open_fare_history_table(ctx.spark, ctx.args.target)
    trips.stream_fare_history(
        _arrivals(ctx, LAKE_BRONZE), target, _make_stream_run(ctx)
    ).awaitTermination()


@commands.add("stream-demand", log(), _TARGET, _RUN_OPTIONS)
def demand(ctx: CommandContext) -> None:
    """Track pickups per zone over a one-hour sliding window."""
    target = monitors.open_demand_table(ctx.spark, ctx.args.target)
    monitors.stream_demand(
        _read_record_stream(ctx), target, _make_stream_run(ctx)
    ).awaitTermination()


@commands.add("stream-activity", log(), _TARGET, _RUN_OPTIONS)
def activity(ctx: CommandContext) -> None:
    """Track when each log partition receives records, to detect feed outages."""
    target = monitors.open_activity_table(ctx.spark, ctx.args.target)
    monitors.stream_feed_activity(
        _read_record_stream(ctx), target, _make_stream_run(ctx)
    ).awaitTermination()
