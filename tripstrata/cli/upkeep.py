"""Repair and maintenance commands. Run them between loads, never concurrently with one."""

from datetime import date, datetime

from tripstrata.cli.invocation import CommandContext
from tripstrata.cli.options import (
    OUTPUT_OPTIONS,
    CommandGroup,
    folder,
    log,
    offsets,
    option,
    tables,
)
from tripstrata.jobs import gold
from tripstrata.jobs.files import read_source_files
from tripstrata.maintenance import adoption, bronze, corrections, silver
from tripstrata.maintenance.compaction import compact_by_date
from tripstrata.plans.checkpoints import (
    GOLD_JOB,
    SILVER_JOB,
    ProgressTracker,
    TopicPosition,
)
from tripstrata.schemas import RIDES_TOPIC
from tripstrata.sources.layers import LAYERS, open_parquet_layer
from tripstrata.sources.swaps import SwapManager
from tripstrata.sources.tables import DatePartitionedTable, ParquetTable

commands = CommandGroup()

_ROW_LAYERS = ("bronze", "silver", "checkpoints")
_TOPIC = option("--topic", default=RIDES_TOPIC, help="default: %(default)s")


@commands.add(
    "set-position",
    option("job", choices=[SILVER_JOB, GOLD_JOB]),
    option("last_id", type=int, help="the highest source id to treat as done"),
    tables("checkpoints"),
)
def set_position(ctx: CommandContext) -> None:
    """Manually rewind or advance the silver or gold checkpoint. Rewinding creates no duplicates."""
    ProgressTracker(ctx.table("checkpoints")).commit_job(
        ctx.args.job, ctx.args.last_id, "MANUAL"
    )


@commands.add(
    "set-offsets",
    option(
        "offsets",
        type=offsets,
        help="the next offsets to read, as PARTITION=OFFSET,...",
    ),
    option("--generation", type=int, help="default: the topic's present one"),
    tables("checkpoints"),
    _TOPIC,
)
def set_offsets(ctx: CommandContext) -> None:
    """Manually rewind or advance bronze offsets. Unlisted partitions are unchanged.

    Records still in bronze are not reloaded, but archived records would be.
    """
    progress = ProgressTracker(ctx.table("checkpoints"))
    committed = progress.of_topic(ctx.args.topic)
    generation = ctx.args.generation or committed.generation
    position = TopicPosition({**committed.offsets, **ctx.args.offsets}, generation)
    progress.commit_topic(ctx.args.topic, position, "MANUAL")


@commands.add(
    "adopt-positions",
    option("old_table", help="the database table with one row per pipeline_name"),
    log(),
    tables("bronze", "checkpoints"),
    OUTPUT_OPTIONS,
)
def adopt_positions(ctx: CommandContext) -> None:
    """Initialize the commit history from a legacy deployment's checkpoint table."""
    deployment = (ctx.log(), ctx.args.topic, *ctx.tables("bronze", "checkpoints"))
    adoption.adopt_positions(ctx.database.read_table(ctx.args.old_table), *deployment)
    ctx.deliver(adoption.resume_points(*deployment))


@commands.add("adopt-silver", tables("bronze", "silver"), OUTPUT_OPTIONS)
def adopt_silver(ctx: CommandContext) -> None:
    """Backfill missing bronze ids and generations in silver."""
    ctx.deliver(adoption.backfill_sources(*ctx.tables("bronze", "silver")))


@commands.add(
    "roll-back",
    option(
        "moment", type=datetime.fromisoformat, help="in UTC, as YYYY-MM-DDTHH:MM:SS"
    ),
    tables(*LAYERS),
    OUTPUT_OPTIONS,
)
def roll_back(ctx: CommandContext) -> None:
    """Roll back silver loads made after a timestamp so they are reprocessed, and correct gold."""
    ctx.deliver(corrections.roll_back_silver(ctx.layers(), ctx.args.moment))


@commands.add("restore-payloads", log(), tables(*LAYERS), OUTPUT_OPTIONS)
def restore_payloads(ctx: CommandContext) -> None:
    """Restore altered bronze payloads from the log and propagate the fixes to silver and gold."""
    layers = ctx.layers()
    repaired = corrections.repair_altered_records(ctx.log(), ctx.args.topic, layers)
    ctx.deliver(corrections.trace_rows(repaired, layers))


@commands.add("rebuild-gold", tables("silver", "gold", "checkpoints"))
def rebuild_gold(ctx: CommandContext) -> None:
    """Overwrite gold with metrics recomputed from all silver rows."""
    gold.rebuild_gold(*ctx.tables("silver", "gold", "checkpoints"))


@commands.add(
    "backfill-gold",
    option("first", type=date.fromisoformat, help="the first date, as YYYY-MM-DD"),
    option("last", type=date.fromisoformat, help="the last date, included"),
    tables("silver", "gold"),
)
def backfill_gold(ctx: CommandContext) -> None:
    """Rebuild gold for a date range, deleting dates that have no trips."""
    gold.backfill_gold(*ctx.tables("silver", "gold"), ctx.args.first, ctx.args.last)


@commands.add(
    "backfill-silver",
    option("source", help="a Parquet file, a folder of them or a glob pattern"),
    tables("silver", "checkpoints"),
    OUTPUT_OPTIONS,
)
def backfill_silver(ctx: CommandContext) -> None:
    """Backfill silver from historical files, skipping trips that already exist."""
    source_df = read_source_files(ctx.spark, ctx.args.source)
    ctx.deliver(
        silver.backfill_from_files(source_df, *ctx.tables("silver", "checkpoints"))
    )


@commands.add("restore-records", log(), tables(*_ROW_LAYERS), OUTPUT_OPTIONS)
def restore_records(ctx: CommandContext) -> None:
    """Re-ingest log records that were committed but never stored."""
    layers = ctx.tables(*_ROW_LAYERS)
    ctx.deliver(bronze.restore_missing_records(ctx.log(), ctx.args.topic, *layers))


@commands.add("restore-keys", log(), tables("bronze", "checkpoints"), OUTPUT_OPTIONS)
def restore_keys(ctx: CommandContext) -> None:
    """Backfill missing log keys in bronze."""
    layers = ctx.tables("bronze", "checkpoints")
    ctx.deliver(bronze.backfill_log_keys(ctx.log(), ctx.args.topic, *layers))


@commands.add("restore-trips", tables(*_ROW_LAYERS), OUTPUT_OPTIONS)
def restore_trips(ctx: CommandContext) -> None:
    """Reprocess committed bronze rows that are missing from silver."""
    ctx.deliver(silver.restore_lost_rows(*ctx.tables(*_ROW_LAYERS)))


@commands.add("remove-doubles", tables("silver"), OUTPUT_OPTIONS)
def remove_doubles(ctx: CommandContext) -> None:
    """Deduplicate silver rows that were appended twice. Backfill gold for their dates afterwards."""
    ctx.deliver(silver.repair_duplicates(ctx.table("silver")))


@commands.add(
    "upgrade-silver", tables("bronze"), folder("target", "the new silver table")
)
def upgrade_silver(ctx: CommandContext) -> None:
    """Reprocess all of bronze into a new silver table with the widened schema."""
    upgraded_table = DatePartitionedTable(
        ctx.spark, ctx.args.target, silver.UPGRADED_SILVER_SCHEMA
    )
    silver.upgrade_schema(ctx.table("bronze"), upgraded_table)


@commands.add("archive", tables(*_ROW_LAYERS), folder("target", "the archive"), _TOPIC)
def archive(ctx: CommandContext) -> None:
    """Archive bronze rows that are no longer needed by any load."""
    archive_table = open_parquet_layer(ctx.spark, "bronze", ctx.args.target)
    bronze.archive_bronze(ctx.args.topic, *ctx.tables(*_ROW_LAYERS), archive_table)


@commands.add("compact", option("layer", choices=list(LAYERS)), tables(*LAYERS))
def compact(ctx: CommandContext) -> None:
    """Compact a table's small files into fewer, larger files."""
    table = ctx.table(ctx.args.layer)
    if isinstance(table, DatePartitionedTable):
        compact_by_date(table)
    elif isinstance(table, ParquetTable):
        table.compact()
    else:
        raise SystemExit("Only tables in folders can be compacted.")


@commands.add("superseded", option("table", help="the folder of any table"))
def superseded(ctx: CommandContext) -> None:
    """List a table's superseded folders with sizes in bytes, oldest first. All are safe to delete."""
    for uri, size in SwapManager(ctx.spark, ctx.args.table).superseded().items():
        print(size, uri)
