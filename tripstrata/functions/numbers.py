"""Predicates, sums and lookups for numbers that may be null, NaN or infinite."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at, when


def is_finite(value: Column | str) -> Column:
    """Return true unless the double is null, NaN or infinite. The result is never null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Return the double if it is finite, otherwise null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite_or_null(name) for name in double_columns})


def is_close_null_safe(left: Column, right: Column, tolerance: float) -> Column:
    """Return true if the values are both null, both NaN, equal, or at most `tolerance` apart."""
    return left.eqNullSafe(right) | coalesce(
        F.abs(left - right) <= tolerance, lit(False)
    )


def or_zero(value: Column | str) -> Column:
    """Coalesce null to 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return or_zero(F.sum(when(condition, value)))


def lookup_long(
    mapping: Mapping[int, int], key: Column | str, default: int | None = None
) -> Column:
    """Look up `key` in a small mapping and return a long, falling back to `default`."""
    fallback = lit(default).cast("long")
    if not mapping:
        return fallback
    entries = ", ".join(f"{map_key}L, {value}L" for map_key, value in mapping.items())
    return coalesce(try_element_at(expr(f"map({entries})"), key), fallback)
