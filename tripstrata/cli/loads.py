"""Commands for the batch loads."""

from tripstrata.audits.log import was_silently_reset
from tripstrata.cli.invocation import CommandContext
from tripstrata.cli.options import (
    NAN_AS_NULL,
    PAGE_SIZE,
    OUTPUT_OPTIONS,
    CommandGroup,
    folder,
    log,
    option,
    tables,
)
from tripstrata.jobs import gold, lake
from tripstrata.jobs.bronze import load_bronze
from tripstrata.jobs.chain import load_report, run_chain
from tripstrata.jobs.files import first_rows, ingest_files, read_source_files
from tripstrata.jobs.gold_totals import DAILY_TOTALS_SCHEMA, apply_increment
from tripstrata.jobs.publish import publish_trips
from tripstrata.jobs.quarantine import QUARANTINE_SCHEMA, split_bronze
from tripstrata.jobs.restatement import restate_from_files, open_restatement_tables
from tripstrata.jobs.silver import load_silver
from tripstrata.plans.checkpoints import JobPositions
from tripstrata.schemas import LAKE_BRONZE
from tripstrata.sources.layers import LAYERS
from tripstrata.sources.tables import ParquetTable

commands = CommandGroup()

_SOURCE = option("source", help="a Parquet file, a folder of them or a glob pattern")
_LAKE_BRONZE = folder("bronze", "the raw fare messages")
_LAKE_SILVER = folder("silver", "the parsed fares")
_LAKE_GOLD = folder("gold", "the summaries, one per run")
_RUN_ID = option(
    "--run-id", type=int, required=True, help="a repeated run replaces its summary"
)


@commands.add("ingest", _SOURCE, folder("target", "the bronze folder for trip files"))
def ingest(ctx: CommandContext) -> None:
    """Append raw trip files to a bronze folder with source metadata."""
    ingest_files(ctx.spark, ctx.args.source, ctx.args.target)


@commands.add(
    "publish",
    _SOURCE,
    log(),
    option("--partitions", type=int, help="default: as many as the topic has, or 24"),
    option(
        "--first-rows",
        type=int,
        help="send only so many trips of each file, for a trial",
    ),
)
def publish(ctx: CommandContext) -> None:
    """Publish each trip in the source files to the log as a JSON record."""
    source_df = read_source_files(ctx.spark, ctx.args.source)
    if ctx.args.first_rows is not None:
        source_df = first_rows(source_df, ctx.args.first_rows)
    publish_trips(source_df, ctx.log(), ctx.args.topic, ctx.args.partitions)


@commands.add(
    "run",
    log(),
    tables(*LAYERS),
    PAGE_SIZE,
    NAN_AS_NULL,
    option(
        "--retries", type=int, default=1, help="further attempts per stage; default: 1"
    ),
    OUTPUT_OPTIONS,
)
def run(ctx: CommandContext) -> None:
    """Run the incremental bronze, silver and gold loads in order."""
    args = ctx.args
    load_results = run_chain(
        ctx.log(),
        args.topic,
        ctx.layers(),
        page_size=args.page_size,
        retries=args.retries,
        nan_as_null=args.nan_as_null,
    )
    ctx.deliver(load_report(ctx.spark, *load_results))


@commands.add(
    "bronze",
    log(),
    tables("bronze", "silver", "checkpoints"),
    option(
        "--compare-contents",
        action="store_true",
        help="also notice a silently reset topic",
    ),
    OUTPUT_OPTIONS,
)
def bronze(ctx: CommandContext) -> None:
    """Load new log records into bronze exactly once.

    A recreated topic is detected from its offsets. If it may have refilled past the checkpoint,
    pass --compare-contents to compare its records with those in bronze first.
    """
    source_log, topic = ctx.log(), ctx.args.topic
    bronze_table, checkpoints = ctx.tables("bronze", "checkpoints")
    known_reset = False
    if ctx.args.compare_contents:
        generation = JobPositions(checkpoints.read()).of_topic(topic).generation
        known_reset = was_silently_reset(
            source_log, topic, bronze_table.read(), generation
        )
    silver_table = ctx.table("silver") if ctx.args.root or ctx.args.silver else None
    load_result = load_bronze(
        source_log,
        topic,
        bronze_table,
        checkpoints,
        silver=silver_table,
        known_reset=known_reset,
    )
    ctx.deliver(load_report(ctx.spark, load_result))


@commands.add(
    "silver",
    tables("bronze", "silver", "checkpoints"),
    PAGE_SIZE,
    NAN_AS_NULL,
    OUTPUT_OPTIONS,
)
def silver(ctx: CommandContext) -> None:
    """Parse new bronze rows into typed trips."""
    layers = ctx.tables("bronze", "silver", "checkpoints")
    load_result = load_silver(
        *layers, ctx.args.page_size, nan_as_null=ctx.args.nan_as_null
    )
    ctx.deliver(load_report(ctx.spark, load_result))


@commands.add(
    "quarantine", tables("bronze", "silver"), folder("rejected", "the quarantine table")
)
def quarantine(ctx: CommandContext) -> None:
    """Parse bronze into a dedicated silver table, quarantining rows without a pickup time."""
    quarantine_table = ParquetTable(ctx.spark, ctx.args.rejected, QUARANTINE_SCHEMA)
    split_bronze(*ctx.tables("bronze", "silver"), quarantine_table)


@commands.add(
    "gold",
    tables("silver", "gold", "checkpoints"),
    PAGE_SIZE,
    option(
        "--feed",
        metavar="FOLDER",
        help="first announce the changed figures in this table",
    ),
    OUTPUT_OPTIONS,
)
def refresh(ctx: CommandContext) -> None:
    """Recompute the dates affected by new silver rows and upsert them into gold."""
    layers = ctx.tables("silver", "gold", "checkpoints")
    if ctx.args.feed:
        gold.announce_changes(
            *layers, ParquetTable(ctx.spark, ctx.args.feed, gold.GOLD_CHANGES)
        )
    ctx.deliver(load_report(ctx.spark, gold.refresh_gold(*layers, ctx.args.page_size)))


@commands.add(
    "restate",
    _SOURCE,
    folder("silver", "the files' trips"),
    folder("gold", "their figures"),
)
def restate(ctx: CommandContext) -> None:
    """Restate silver and gold from trip files. A newer fetch of a file replaces the earlier one."""
    layers = open_restatement_tables(ctx.spark, ctx.args.silver, ctx.args.gold)
    restate_from_files(read_source_files(ctx.spark, ctx.args.source), *layers)


@commands.add(
    "gold-from-totals", tables("silver", "gold"), folder("totals", "the running totals")
)
def refresh_from_totals(ctx: CommandContext) -> None:
    """Update gold incrementally by adding new silver rows to running daily totals."""
    totals_table = ParquetTable(ctx.spark, ctx.args.totals, DAILY_TOTALS_SCHEMA)
    apply_increment(ctx.table("silver").read(), totals_table, ctx.table("gold"))


@commands.add("lake-run", _LAKE_BRONZE, _LAKE_SILVER, _LAKE_GOLD, _RUN_ID)
def lake_run(ctx: CommandContext) -> None:
    """Run the lake's silver job and then its gold job."""
    lake.run_lake(
        ctx.spark, ctx.args.bronze, ctx.args.silver, ctx.args.gold, ctx.args.run_id
    )


@commands.add("lake-silver", _LAKE_BRONZE, _LAKE_SILVER)
def lake_silver(ctx: CommandContext) -> None:
    """Parse new fare messages, dropping those without a trip id."""
    lake.transform_fares(ctx.spark, ctx.args.bronze, ctx.args.silver)


@commands.add("lake-gold", _LAKE_SILVER, _LAKE_GOLD, _RUN_ID)
def lake_gold(ctx: CommandContext) -> None:
    """Add one overall summary of the parsed fares to the lake's gold folder."""
    lake.summarize_fares(ctx.spark, ctx.args.silver, ctx.args.gold, ctx.args.run_id)


@commands.add(
    "lake-merge", _LAKE_BRONZE, folder("latest", "the table with one fare per trip")
)
def lake_merge(ctx: CommandContext) -> None:
    """Merge fare messages into a table that keeps each trip's latest fare."""
    messages_df = ctx.spark.read.schema(LAKE_BRONZE).parquet(ctx.args.bronze)
    lake.merge_latest_fares(
        messages_df, ParquetTable(ctx.spark, ctx.args.latest, lake.LATEST_FARES_SCHEMA)
    )
