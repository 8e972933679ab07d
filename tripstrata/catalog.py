"""Registry of snapshot queries by name. Each takes a SparkSession and a snapshot folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripstrata.analytics import queries as analytics
from tripstrata.audits import queries as audits
from tripstrata.jobs import database_queries
from tripstrata.jobs import queries as jobs
from tripstrata.maintenance import queries as maintenance
from tripstrata.models import queries as models
from tripstrata.plans import queries as plans
from tripstrata.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query_fn
    for module in (
        jobs,
        database_queries,
        plans,
        maintenance,
        streaming,
        audits,
        analytics,
        models,
    )
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}
