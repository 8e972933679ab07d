"""Audit raw JSON payloads for parse failures, schema drift and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    octet_length,
    posexplode,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from tripstrata.functions.numbers import is_finite, sum_where
from tripstrata.functions.offsets import has_log_key
from tripstrata.functions.payloads import (
    digest,
    get_last_entry,
    parse_payload,
    parse_payload_entries,
)
from tripstrata.operators.spreading import across_cores
from tripstrata.schemas import DOUBLE, LOG_KEY, STRING, TRIP_FIELDS, Field, table_schema
from tripstrata.session import create_local_dataframe

_OUTCOMES = ("unreadable", "absent", "explicit_null", "invalid", "non_finite", "valid")

# Matches a simple number or string after a key, to be masked as 0 or "0". The placeholder is valid
# JSON of the same type, so masking changes neither the keys nor whether the payload parses.
_SIMPLE_VALUE_PATTERN = (
    r'":(?<=\w":) ?(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])|(?<q>")[^"\\\x00-\x1f]*+")'
)
_VALUE_PLACEHOLDER = '":${q}0${q}'

# Captures a JSON string after its opening quote. Possessive to avoid backtracking on long values.
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# Assumes every string has been prefixed with "s". Any other first character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _classify_field_outcome(field: Field) -> Column:
    """Return the field's parse outcome for each row as an index into `_OUTCOMES`."""
    value = col(field.column)
    entry = get_last_entry("entries", field.key)
    is_valid = is_finite(value) if field.type == DOUBLE else value.isNotNull()
    outcome_index = _OUTCOMES.index
    return (
        when(is_valid, outcome_index("valid"))
        .when(value.isNotNull(), outcome_index("non_finite"))
        .when(col("entries").isNull(), outcome_index("unreadable"))
        .when(entry.isNull(), outcome_index("absent"))
        .when(entry["value"].isNull(), outcome_index("explicit_null"))
        .otherwise(outcome_index("invalid"))
    )


def profile_fields(
    bronze: DataFrame, fields: Sequence[Field] = TRIP_FIELDS
) -> DataFrame:
    """Count the rows with each parse outcome for every declared field.

    Only payloads with a null field are parsed a second time. Rows are aggregated by their
    combination of outcomes first, so only the few distinct combinations are exploded by field.
    """
    has_null_field = expr(" OR ".join(f"`{field.column}` IS NULL" for field in fields))
    combinations_df = (
        parse_payload(across_cores(bronze).select("json_data"), "json_data", fields)
        .withColumn("entries", when(has_null_field, parse_payload_entries("json_data")))
        .select(array(*map(_classify_field_outcome, fields)).alias("outcomes"))
        .groupBy("outcomes")
        .count()
    )
    keys = [field.key for field in fields]
    field_outcomes = explode(map_from_arrays(lit(keys), "outcomes")).alias(
        "field_name", "outcome"
    )
    # Union in the declared fields so that each has a row even if bronze is empty.
    fields_df = create_local_dataframe(
        bronze.sparkSession,
        [{"field_name": key} for key in keys],
        table_schema(field_name=STRING),
    )
    count_exprs = [
        sum_where(col("outcome") == index, "count").alias(name)
        for index, name in enumerate(_OUTCOMES)
    ]
    outcomes_df = combinations_df.select(field_outcomes, "count").unionByName(
        fields_df, allowMissingColumns=True
    )
    return outcomes_df.groupBy("field_name").agg(*count_exprs)


def detect_schema_drift(
    bronze: DataFrame, fields: Sequence[Field] = TRIP_FIELDS
) -> DataFrame:
    """Return the payload count and id range per top-level key and JSON type, flagging declared keys.

    Payloads are first grouped by shape (their text with simple values masked), so only the few
    distinct shapes need parsing. The string "5" and the number 5 are identical when parsed as
    text, so every string in a shape is prefixed with "s" to distinguish them.
    """
    shape = regexp_replace("json_data", _SIMPLE_VALUE_PATTERN, _VALUE_PLACEHOLDER)
    shapes_df = (
        across_cores(bronze)
        .groupBy(shape.alias("shape"))
        .agg(
            count("*").alias("rows"),
            F.min("id").alias("first"),
            F.max("id").alias("last"),
        )
    )
    entries = parse_payload_entries(
        regexp_replace("shape", _STRING_LITERAL_PATTERN, '"s$1')
    )
    first_char = max_by(substring("entry.value", 1, 1), "place")
    json_type = when(first_char.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == prefix, type_name)
    is_declared = (
        col("json_key").isin([field.key for field in fields]).alias("is_declared")
    )
    return (
        shapes_df.select(
            "rows", "first", "last", posexplode(entries).alias("place", "entry")
        )
        .groupBy("rows", "first", "last", substr("entry.key", lit(2)).alias("json_key"))
        .agg(json_type.otherwise("number").alias("json_type"))
        .groupBy("json_key", "json_type", is_declared)
        .agg(
            F.sum("rows").alias("payloads"),
            F.min("first").alias("first_id"),
            F.max("last").alias("last_id"),
        )
    )


def find_duplicate_payloads(bronze: DataFrame) -> DataFrame:
    """Return one summary row for each payload stored more than once.

    Multiple `log_keys` indicate producer resends; more copies than keys indicate loader duplicates.
    """
    log_key = when(has_log_key(), struct(*LOG_KEY.names)).alias("log_key")
    payload_bytes = octet_length("json_data").cast("long").alias("payload_bytes")
    return (
        bronze.filter(col("json_data").isNotNull())
        .groupBy(digest("json_data").alias("payload"), payload_bytes, log_key)
        .agg(
            F.min("id").alias("first"),
            F.max("id").alias("last"),
            count("*").alias("rows"),
        )
        .groupBy("payload", "payload_bytes")
        .agg(
            F.min("first").alias("first_id"),
            F.max("last").alias("last_id"),
            F.sum("rows").alias("copies"),
            count("log_key").alias("log_keys"),
            sum_where(col("log_key").isNull(), "rows").alias("keyless_rows"),
        )
        .filter(col("copies") > 1)
        .select(
            "first_id", "last_id", "copies", "log_keys", "keyless_rows", "payload_bytes"
        )
    )
