"""Near-duplicate detection for rows that record the same ride with slightly different timestamps.

Rows with the same vendor, zones, distance and total are linked if their pickup times and their
dropoff times each differ by at most 30 seconds. A group is a connected component of these links.
To avoid pairwise comparisons, the (pickup, dropoff) plane is divided into grid cells as wide as
the tolerance. All rows in a cell are linked, so only neighbouring cells need to be checked.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, floor, lag, lead, when

from tripstrata.functions.numbers import is_finite
from tripstrata.functions.times import offset_in_bucket, time_bucket
from tripstrata.operators.graphs import connected_components
from tripstrata.operators.joins import lookup_join
from tripstrata.schemas import DROPOFF, PICKUP, RIDE_KEY, ROUTE_COLUMNS
from tripstrata.scratch import materialize

_TOLERANCE = timedelta(seconds=30)
_EXACT_MATCH_COLUMNS = ("vendorid", *ROUTE_COLUMNS, "trip_distance", "total_amount")
_CELL_KEY = (*_EXACT_MATCH_COLUMNS, "column", "row")
_COLUMNS_PER_STRIP = 1024

# (column, row) offsets to four of a cell's eight neighbours; symmetry covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_near_duplicate_groups(silver: DataFrame) -> DataFrame:
    """Return each row in a group of two or more, with the group's minimum id and size."""
    points = (
        silver.dropna(subset=list(RIDE_KEY))
        .filter(is_finite("trip_distance") & is_finite("total_amount"))
        .select(
            "id",
            *_EXACT_MATCH_COLUMNS,
            time_bucket(col(PICKUP), _TOLERANCE).alias("column"),
            time_bucket(col(DROPOFF), _TOLERANCE).alias("row"),
            PICKUP,
            DROPOFF,
        )
    )
    candidates = materialize(
        lookup_join(points, _find_candidate_cells(points), _CELL_KEY, spread_by="id")
    )
    edges = _find_linked_cells(candidates.filter("may_have_neighbour"))
    components = connected_components(edges).toDF("cell_id", "root")
    grouped = lookup_join(
        candidates, components, ["cell_id"], spread_by="id", how="left"
    ).select("id", coalesce("root", "cell_id").alias("group_id"))
    group_sizes = grouped.groupBy("group_id").agg(count("*").alias("group_size"))
    duplicates = lookup_join(
        grouped, group_sizes.filter(col("group_size") > 1), ["group_id"], "id"
    )
    return duplicates.select("id", "group_id", "group_size")


def _find_candidate_cells(points: DataFrame) -> DataFrame:
    """Return cells with multiple rows or a possible neighbour, identified by their minimum id.

    This prunes the many isolated single-row cells. Neighbours are searched for within strips of
    grid columns, so cells on a strip boundary are always kept.
    """
    column = col("column")
    strip_offset = column % _COLUMNS_PER_STRIP
    strip_window = Window.partitionBy(
        *_EXACT_MATCH_COLUMNS, column - strip_offset
    ).orderBy(column)
    may_have_neighbour = (
        strip_offset.isin(0, _COLUMNS_PER_STRIP - 1)
        | (column - lag(column).over(strip_window) <= 1)
        | (lead(column).over(strip_window) - column <= 1)
    )
    return (
        points.groupBy(*_CELL_KEY)
        .agg(F.min("id").alias("cell_id"), count("*").alias("rows"))
        .withColumn("may_have_neighbour", may_have_neighbour)
        .filter("rows > 1 OR may_have_neighbour")
        .drop("rows")
    )


def _find_linked_cells(candidates: DataFrame) -> DataFrame:
    """Return the pairs of neighbouring cells connected by at least one pair of linked rows.

    Let (x, y) be a row's offset within its cell, multiplied by the neighbour offset. A row in the
    far (target) cell is within tolerance of one in the near (source) cell if and only if neither
    its x nor its y is greater. A sweep along x with a running minimum of y finds such a pair. It
    runs within each second of x and then across seconds, so even a dense cell is parallelized.
    """
    border_key = [*_CELL_KEY, "right", "up"]
    border_sides = [
        (right, up, far) for right, up in _NEIGHBOUR_OFFSETS for far in (0, 1)
    ]
    is_far = col("far") == 1
    y = offset_in_bucket(col(DROPOFF), _TOLERANCE) * col("up")
    border_points = candidates.selectExpr(
        "*", f"inline(array({', '.join(map(str, border_sides))})) AS (right, up, far)"
    ).withColumns(
        {
            "column": col("column") - col("far") * col("right"),
            "row": col("row") - col("far") * col("up"),
            "x": offset_in_bucket(col(PICKUP), _TOLERANCE) * col("right"),
            "near_y": when(~is_far, y),
            "far_y": when(is_far, y),
            "source": when(~is_far, col("cell_id")),
            "target": when(is_far, col("cell_id")),
        }
    )
    cell_id_aggs = [F.max("source").alias("source"), F.max("target").alias("target")]
    sweep_aggs = [
        F.max("near_y").alias("near_y"),
        F.min("far_y").alias("far_y"),
        *cell_id_aggs,
    ]
    same_second_window = Window.partitionBy(*border_key, "second").orderBy("x")
    prior_seconds_window = (
        Window.partitionBy(*border_key)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        border_points.groupBy(*border_key, "x")
        .agg(*sweep_aggs)
        .withColumn("second", floor(col("x") / 1_000_000))
        .withColumn("close", F.min("far_y").over(same_second_window) <= col("near_y"))
        .groupBy(*border_key, "second")
        .agg(*sweep_aggs, bool_or("close").alias("close"))
        .withColumn(
            "distant", F.min("far_y").over(prior_seconds_window) <= col("near_y")
        )
        .groupBy(*border_key)
        .agg(*cell_id_aggs, bool_or(col("close") | col("distant")).alias("is_linked"))
        .filter("is_linked")
        .select("source", "target")
    )
