"""Read-only reporting commands."""

import inspect
from datetime import datetime

from tripstrata.catalog import QUERIES
from tripstrata.cli.invocation import CommandContext
from tripstrata.cli.options import (
    OUTPUT_OPTIONS,
    CommandGroup,
    log,
    offsets,
    option,
    tables,
)
from tripstrata.plans.backlog import stage_backlogs
from tripstrata.plans.checkpoints import get_latest_commits
from tripstrata.plans.offsets import replay
from tripstrata.streaming.monitors import open_activity_table, sessionize_feed_activity

commands = CommandGroup()


def replay_start(text: str) -> datetime | dict[int, int]:
    """Parse an ISO timestamp such as `2024-05-25T08:00`, or per-partition offsets."""
    return offsets(text) if "=" in text else datetime.fromisoformat(text)


@commands.add("positions", tables("checkpoints"), OUTPUT_OPTIONS)
def positions(ctx: CommandContext) -> None:
    """Show the latest commit for each job, topic and partition."""
    commits_df = get_latest_commits(ctx.table("checkpoints").read())
    ctx.deliver(commits_df.orderBy("job_name", "topic", "kafka_partition"))


@commands.add("backlog", tables("bronze", "silver", "checkpoints"), OUTPUT_OPTIONS)
def backlog(ctx: CommandContext) -> None:
    """Show the number of rows pending for the silver and gold jobs."""
    layers = ctx.tables("checkpoints", "bronze", "silver")
    ctx.deliver(stage_backlogs(*(table.read() for table in layers)))


@commands.add(
    "replay",
    option(
        "start", type=replay_start, help="a time, or offsets as PARTITION=OFFSET,..."
    ),
    log(),
    OUTPUT_OPTIONS,
)
def replay_topic(ctx: CommandContext) -> None:
    """Replay a topic from a timestamp or offsets without updating checkpoints."""
    ctx.deliver(replay(ctx.log(), ctx.args.topic, ctx.args.start))


@commands.add(
    "sessions",
    option("activity", help="the target folder of stream-activity"),
    OUTPUT_OPTIONS,
)
def sessions(ctx: CommandContext) -> None:
    """Show each log partition's activity sessions and the gaps between them."""
    ctx.deliver(
        sessionize_feed_activity(
            open_activity_table(ctx.spark, ctx.args.activity).read()
        )
    )


@commands.add(
    "extract",
    option("sql", help="any query that the database understands"),
    option(
        "--split-by", metavar="COLUMN", help="an integer column to read in parallel by"
    ),
    OUTPUT_OPTIONS,
)
def extract(ctx: CommandContext) -> None:
    """Run a SQL query against the database."""
    ctx.deliver(ctx.database.read_query(ctx.args.sql, ctx.args.split_by))


@commands.add(
    "query",
    option(
        "name", choices=list(QUERIES), metavar="name", help="see the command `queries`"
    ),
    option(
        "snapshot", help="the folder with the tables, such as the root of the loads"
    ),
    OUTPUT_OPTIONS,
)
def query(ctx: CommandContext) -> None:
    """Run a report on a snapshot, or dry-run a job on scratch copies of its tables."""
    ctx.deliver(QUERIES[ctx.args.name](ctx.spark, ctx.args.snapshot))


@commands.add("queries")
def queries(_ctx: CommandContext) -> None:
    """List the available reports and job dry runs."""
    width = max(map(len, QUERIES))
    for name, query_fn in sorted(QUERIES.items()):
        print(f"{name:{width}}  {inspect.getdoc(query_fn).splitlines()[0]}")
