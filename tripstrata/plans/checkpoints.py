"""Load checkpoints, stored as an append-only commit history.

A job writes its rows first and then commits its position. The latest commit takes precedence
regardless of its status, so manually appending one rewinds or advances a job.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from tripstrata.functions.numbers import or_zero
from tripstrata.functions.times import utc_now
from tripstrata.schemas import CHECKPOINTS
from tripstrata.session import create_local_dataframe
from tripstrata.sources.tables import Table

BRONZE_JOB = "bronze"
SILVER_JOB = "silver"
GOLD_JOB = "gold"
FIRST_GENERATION = 1


@dataclass(frozen=True)
class TopicPosition:
    """The next offset to read in each committed partition, and the generation it refers to."""

    offsets: Mapping[int, int]
    generation: int


def get_latest_commits(history: DataFrame) -> DataFrame:
    """Return the latest commit per job, or per topic and partition for the bronze job.

    Null positions default to 0 and null generations to `FIRST_GENERATION`.
    """
    is_bronze = col("job_name") == BRONZE_JOB
    bronze_keys = [
        when(is_bronze, col(name)).alias(name) for name in ("topic", "kafka_partition")
    ]
    values = {
        "commit_id": col("commit_id"),
        "last_processed_id": or_zero("last_processed_id"),
        "last_processed_offset": or_zero("last_processed_offset"),
        "kafka_generation": coalesce("kafka_generation", lit(FIRST_GENERATION)),
    }
    latest_values = [
        max_by(value, "commit_id").alias(name) for name, value in values.items()
    ]
    return history.groupBy("job_name", *bronze_keys).agg(*latest_values)


class JobPositions:
    """The checkpoint positions of all jobs, held as one row per job and log partition.

    `silver` is the highest bronze id that silver has processed, and `gold` the highest silver id
    that gold has processed. Both start at 0.
    """

    def __init__(self, history: DataFrame):
        self._commits: list[Row] = get_latest_commits(history).collect()
        last_ids = {
            commit.job_name: commit.last_processed_id for commit in self._commits
        }
        self.silver: int = last_ids.get(SILVER_JOB, 0)
        self.gold: int = last_ids.get(GOLD_JOB, 0)
        self.last_commit_id: int = max(
            (commit.commit_id for commit in self._commits), default=0
        )

    def of_topic(self, topic: str) -> TopicPosition:
        """Return the bronze job's committed offsets and generation for a topic."""
        commits = [
            c
            for c in self._commits
            if c.topic == topic and c.kafka_partition is not None
        ]
        return TopicPosition(
            offsets={c.kafka_partition: c.last_processed_offset for c in commits},
            generation=max(
                (c.kafka_generation for c in commits), default=FIRST_GENERATION
            ),
        )


class ProgressTracker(JobPositions):
    """Loads a run's starting positions and commits new checkpoints."""

    def __init__(self, checkpoints: Table):
        history = checkpoints.read()
        super().__init__(history)
        self._spark = history.sparkSession
        self._checkpoints = checkpoints

    def commit_job(self, job: str, last_id: int, status: str = "SUCCESS") -> None:
        """Record the highest source id that silver or gold has processed."""
        self._commit([{"job_name": job, "last_processed_id": last_id}], status)

    def commit_topic(
        self,
        topic: str,
        position: TopicPosition,
        status: str = "SUCCESS",
        last_ids: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically record all partition offsets, their generation and any per-job `last_ids`."""
        common_fields = {
            "job_name": BRONZE_JOB,
            "topic": topic,
            "kafka_generation": position.generation,
        }
        commits = [
            {
                **common_fields,
                "kafka_partition": partition,
                "last_processed_offset": offset,
            }
            for partition, offset in sorted(position.offsets.items())
        ]
        commits += [
            {"job_name": job, "last_processed_id": last_id}
            for job, last_id in (last_ids or {}).items()
        ]
        self._commit(commits, status)

    def _commit(self, commits: list[dict[str, Any]], status: str) -> None:
        now = utc_now()
        rows = [
            {**commit, "commit_id": commit_id, "last_run": now, "status": status}
            for commit_id, commit in enumerate(commits, self.last_commit_id + 1)
        ]
        # A single partition is written as one file or one transaction, so the commit is atomic.
        self._checkpoints.append(
            create_local_dataframe(self._spark, rows, CHECKPOINTS).coalesce(1)
        )
        self.last_commit_id += len(rows)
