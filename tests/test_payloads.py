"""Tests for JSON parsing and serialization. All payloads, valid or malformed, are synthetic."""

import json
import math
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_df,
    collect_dicts,
    make_silver_df,
    trip,
)
from tripstrata.functions.payloads import parse_fares, parse_trips, serialize_trip
from tripstrata.jobs.quarantine import get_rejected_rows
from tripstrata.schemas import DROPOFF, PICKUP, STRING, TIME, TRIP_COLUMNS, TRIP_FIELDS


def make_pickup_payload(value):
    return json.dumps({PICKUP: value})


# Maps each payload to its expected parsed values; all other columns must be null.
PARSE_CASES = {
    None: {},
    "": {},
    " \t\n": {},
    "not json": {},
    "{}": {},
    '[{"VendorID": 1}]': {},
    '{"VendorID": 1, "extra": 0.5, "mta': {},
    '{"VendorID": "x", "extra": 0.5, "mta_tax": 1': {},
    '{"VendorID": 1, "extra": 2}': {"vendorid": 1, "extra": 2.0},
    '{"VendorID": 2.0, "extra": 1}': {"extra": 1.0},
    '{"VendorID": "2", "extra": 1}': {"extra": 1.0},
    '{"VendorID": 2147483648, "payment_type": -2147483648}': {"payment_type": -(2**31)},
    '{"VendorID": [1], "extra": {"a": 1}, "mta_tax": 5e-1}': {"mta_tax": 0.5},
    '{"extra": "1.5", "VendorID": 1}': {"vendorid": 1},
    '{"extra": NaN, "mta_tax": "NaN"}': {"extra": math.nan, "mta_tax": math.nan},
    '{"extra": Infinity, "mta_tax": "-Infinity"}': {
        "extra": math.inf,
        "mta_tax": -math.inf,
    },
    '{"vendorid": 5, "VendorID ": 6, "nested": {"VendorID": 7}}': {},
    '{"VendorID": 1, "VendorID": 2, "extra": 1, "extra": null}': {"vendorid": 2},
    r'{"VendorID": 3}': {"vendorid": 3},
    '{"store_and_fwd_flag": " ñ "}': {"store_and_fwd_flag": " ñ "},
    '{"store_and_fwd_flag": 1}': {"store_and_fwd_flag": "1"},
    '{"store_and_fwd_flag": true}': {"store_and_fwd_flag": "true"},
    make_pickup_payload("2024-03-10 02:30:00"): {PICKUP: datetime(2024, 3, 10, 2, 30)},
    make_pickup_payload("2024-01-05T23:59:59.000001"): {
        PICKUP: datetime(2024, 1, 5, 23, 59, 59, 1)
    },
    make_pickup_payload("2023-02-29 10:00:00"): {},
    make_pickup_payload("2024-01-05 24:00:00"): {},
    make_pickup_payload("01/05/2024 10:00"): {},
    make_pickup_payload("now"): {},
    make_pickup_payload(2024): {},
}
REJECTION_CASES = {
    None: "empty",
    " \t\r\n": "empty",
    "null": "malformed",
    "[]": "malformed",
    '{"tpep_pickup_datetime": "2024-01-05 10:00:00"': "malformed",
    '{"extra": NaN}': "no_pickup",
    make_pickup_payload(None): "no_pickup",
    make_pickup_payload("null"): "bad_pickup",
    make_pickup_payload({"at": "2024-01-05 10:00:00"}): "bad_pickup",
    make_pickup_payload("2024-01-05 10:00:00"): None,
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def parsed(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    parsed_df = parse_trips(
        make_bronze_df(session, [{"json_data": payload} for payload in PARSE_CASES])
    )
    return {
        row["json_data"]: {name: row[name] for name in TRIP_COLUMNS}
        for row in collect_dicts(parsed_df)
    }


@pytest.mark.parametrize("text", PARSE_CASES)
def test_parse_errors_nullify_only_affected_fields(parsed, text):
    assert_same_rows([parsed[text]], [dict.fromkeys(TRIP_COLUMNS) | PARSE_CASES[text]])


def test_rejected_rows_get_first_matching_reason(spark):
    rejected_df = get_rejected_rows(
        make_bronze_df(spark, [{"json_data": payload} for payload in REJECTION_CASES])
    )
    reasons = {row["json_data"]: row["reason"] for row in collect_dicts(rejected_df)}
    assert reasons == {
        payload: reason for payload, reason in REJECTION_CASES.items() if reason
    }


def test_serialization_round_trip_preserves_values(spark):
    trips = [
        trip(
            datetime(2024, 3, 10, 2, 30, 0, 120),
            store_and_fwd_flag='"ñ\\\n',
            extra=0.1 + 0.2,
        ),
        trip(
            datetime(999, 1, 1), fare_amount=math.nan, extra=-math.inf, tip_amount=1e300
        ),
        dict.fromkeys(TRIP_COLUMNS),
    ]
    serialized_df = make_silver_df(spark, trips).select(
        serialize_trip().alias("json_data")
    )
    assert_same_rows(parse_trips(serialized_df).drop("json_data"), trips)


def test_serialized_payload_has_all_keys_and_omits_zero_fractional_seconds(spark):
    row = trip(datetime(2024, 1, 5, 8), minutes=1.005, extra=None)
    payload = json.loads(
        make_silver_df(spark, [row]).select(serialize_trip()).first()[0]
    )
    assert list(payload) == [field.key for field in TRIP_FIELDS]
    assert payload[PICKUP] == "2024-01-05 08:00:00"
    assert payload[DROPOFF] == "2024-01-05 08:01:00.300000"


def test_parse_fares_requires_trip_id_and_allows_null_fare(spark):
    payloads = [
        '{"trip_id": 0, "fare": 7}',
        '{"trip_id": 1, "fare": "7"}',
        '{"fare": 7}',
        "?",
        None,
    ]
    messages_df = make_df(
        spark,
        [(payload,) for payload in payloads],
        kafka_value=STRING,
        kafka_timestamp=TIME,
    )
    fares = {
        row["trip_id"]: row["fare"] for row in collect_dicts(parse_fares(messages_df))
    }
    assert fares == {0: 7.0, 1: None}
