"""Generate a small snapshot of edge-case rows. All data, including corrupt payloads, is synthetic.

Values are drawn from small sets so that ties, duplicates and boundary values occur frequently.
Timestamps span midnight, a month boundary and the daylight saving time gap, and reach both ends
of the supported date range.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_payload, make_record, trip, write_snapshot
from tripstrata.schemas import FARES_TOPIC, RIDES_TOPIC, TRIP

EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 59, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 1, 31, 23, 50),
    datetime(2024, 2, 15, 23, 59, 59, 999999),
    datetime(2023, 12, 15),
    datetime(2024, 3, 26, 8),
    datetime(1969, 12, 31, 23, 59, 50),
    datetime(1, 1, 2, 0, 5),
    datetime(9999, 12, 28, 23, 50),
]
OFFSET_SECONDS = [0, 0, 0, 1, 15, 29.999999, 30, 30.000001, 45, 60, 90]
DURATION_MINUTES = [10, 10, 10, 10.5, 11, 0, -5, 1, 37.25, 180, 180.01, 1440, 1440.01]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -13.5, 1e9]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\n",
    "not json",
    "[]",
    "{}",
    "null",
    '"text"',
    '{"VendorID": 1, "tpep',
]
EDGE_CASE_PAYLOAD_SUFFIXES = [
    '"VendorID": null, "vendorid": 7',
    '"Airport_fee": null, "airport_fee": NaN, "zone_fee": 1',
    '"zone_fee": "0.5", "total_amount": 13.5',
    '"fare_amount": "NaN", "tip_amount": "-Infinity", "NaN": Infinity',
    '"nested": {"VendorID": 9, "a": 1, "a": [2]}, "list": [{"x": "y"}], "yes": true, "no": false',
    r'"café \"q\": \\": "s", "": "", "Ünï": "{", "tpep_dropoff_datetime ": 5',
    '"tpep_pickup_datetime": "2024-02-30 10:00:00", "store_and_fwd_flag": false',
    '"tpep_pickup_datetime": "2024-03-10T02:15:00.250000", "tpep_dropoff_datetime": 1710127399',
    '"long": "' + r"ab\"" * 16_000 + '"',
]
WRONG_TYPES = {
    "vendorid": 2.0,
    "pulocationid": "10",
    "dolocationid": 2**31,
    "fare_amount": "1.5",
}
FILE_NAMES = [
    "a.parquet",
    "A.parquet",
    "b c+d%20.parquet",
    "x=y/z*.parquet",
    "007",
    "_hidden",
    "",
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.known_trips = [self.new_trip() for _ in range(25)]
        self.known_trips += [
            {**charge, "total_amount": -13.5} for charge in self.known_trips[:8]
        ]

    def chance(self, probability):
        return self.random.random() < probability

    def maybe(self, value):
        return None if self.chance(0.12) else value

    def ids(self, count):
        steps = [1] * 30 + [2, 7, 49_999, 50_000, 50_001, 70_000, 3_000_000]
        row_id = -5
        return [
            row_id := row_id + (self.pick(steps) if n > 8 else 1) for n in range(count)
        ]

    def new_trip(self):
        values = trip(
            self.pick(EDGE_CASE_TIMESTAMPS)
            + timedelta(seconds=self.pick(OFFSET_SECONDS)),
            self.pick(DURATION_MINUTES),
            vendorid=self.pick([1, 1, 1, 2]),
            pulocationid=self.pick([1, 1, 1, 2, 3, -4]),
            dolocationid=self.pick([2, 2, 2, 1, 3, 999]),
            trip_distance=self.pick([2.0, 2.0, 2.0, 3.5, 100.0]),
            fare_amount=self.pick([10.0] * 6 + [10.5, 11.0, 14.005, 80.0, 1.0]),
            total_amount=self.pick([13.5, 13.5, 13.5, -13.5, 20.0]),
            store_and_fwd_flag=self.pick(["N", "N", "N", "Y", "n", "Y ", "", "Ｎ"]),
        )
        for field in TRIP:
            if self.chance(0.02):
                is_double = field.dataType.typeName() == "double"
                values[field.name] = self.pick(EDGE_CASE_DOUBLES) if is_double else None
        return values

    def trip(self):
        return (
            dict(self.pick(self.known_trips)) if self.chance(0.4) else self.new_trip()
        )

    def trip_text(self):
        if self.chance(0.08):
            return self.pick(EDGE_CASE_PAYLOADS)
        values = self.trip()
        if self.chance(0.05):
            values.update([self.pick(list(WRONG_TYPES.items()))])
        payload = make_payload(values)
        return (
            f"{payload[:-1]}, {self.pick(EDGE_CASE_PAYLOAD_SUFFIXES)}}}"
            if self.chance(0.12)
            else payload
        )

    def fare_text(self):
        trip_id = self.pick([0, 0, 1, 2, 3, 4, 5, 6, -7, None, 2.0, "3", 2**31])
        fare = self.pick([1.0, 2.5, 2.5, 7, "1.5", *EDGE_CASE_DOUBLES])
        payload = json.dumps({"trip_id": trip_id, "fare": fare})
        return self.pick(EDGE_CASE_PAYLOADS) if self.chance(0.1) else payload

    def sent_at(self):
        base_time = self.pick([datetime(2024, 3, 10, 1), datetime(2024, 5, 24, 23)])
        minutes = self.pick([0, 30, 60, 120, 270])
        return base_time + timedelta(minutes=minutes, microseconds=self.pick([0, 1]))

    def log(self, topic, partitions, text):
        records = []
        for partition, count in partitions.items():
            offset = self.pick([-1, 4, 65_530])
            for _ in range(count):
                offset += self.pick([1] * 12 + [2, 70_000])
                key = self.pick([None, b"", "clé".encode()])
                records.append(
                    make_record(partition, offset, text(), topic, self.sent_at(), key)
                )
        return records

    def log_key(self, record):
        return {
            "kafka_partition": self.maybe(record["log_partition"]),
            "kafka_offset": self.maybe(record["log_offset"]),
            "kafka_generation": self.maybe(self.pick([1, 2, 2, 2, 3])),
        }

    def bronze(self, rides):
        rows = []
        for row_id in self.ids(260):
            record = self.pick(rides)
            payload = (
                None if record["log_value"] is None else record["log_value"].decode()
            )
            stored_payload = self.trip_text() if self.chance(0.2) else payload
            rows.append(
                {"id": row_id, "json_data": stored_payload, **self.log_key(record)}
            )
        return rows

    def silver(self, rides, bronze):
        rows = []
        for row_id in self.ids(600):
            lineage = {
                **self.log_key(self.pick(rides)),
                "bronze_id": self.pick(bronze)["id"],
            }
            if self.chance(0.2):
                lineage.update(bronze_id=None, kafka_generation=None)
            values = (
                self.pick(rows)
                if rows and self.chance(0.1)
                else {**self.trip(), **lineage}
            )
            rows.append({**values, "id": row_id})
        for week, count in enumerate([4, 6, 2, 4, 7, 1, 0, 3]):
            for _ in range(count):
                pickup = datetime(2023, 10, 2) + timedelta(weeks=week)
                rows.append(trip(pickup, id=rows[-1]["id"] + 1, vendorid=5))
        return rows

    def checkpoints(self, rides, bronze, silver):
        commits = []
        for job, source in (("silver", bronze), ("gold", silver), ("Gold", silver)):
            watermarks = [
                self.maybe(self.pick(source)["id"] + self.pick([0, 1]))
                for _ in range(12)
            ]
            for watermark in (-2, *watermarks, source[len(source) // 2]["id"]):
                commits.append({"job_name": job, "last_processed_id": watermark})
        for source in self.random.choices(
            [r for r in rides if r["log_partition"] != 2], k=12
        ):
            commits.append(
                {
                    "job_name": "bronze",
                    "topic": self.pick([RIDES_TOPIC] * 5 + ["gone", None]),
                    "kafka_partition": self.maybe(source["log_partition"]),
                    "last_processed_offset": self.maybe(source["log_offset"] + 1),
                    "kafka_generation": self.maybe(2),
                }
            )
        for index, commit in enumerate(commits):
            status = self.maybe(self.pick(["SUCCESS", "MANUAL"]))
            commit.update(
                commit_id=3 * index, last_run=self.maybe(self.sent_at()), status=status
            )
        return commits

    def tables(self):
        rides = self.log(RIDES_TOPIC, {0: 150, 1: 40, 2: 30, 7: 1}, self.trip_text)
        other_topic_records = self.log("Taxi-Rides", {0: 5}, self.trip_text)
        bronze = self.bronze(rides)
        silver = self.silver(rides, bronze)
        days = {ts.date() for ts in EDGE_CASE_TIMESTAMPS[:4]} | {
            date(2024, 1, 5),
            date(2023, 1, 1),
        }
        file_rows = [
            {"file_name": self.pick(FILE_NAMES), "file_row": 3 * n, **self.trip()}
            for n in range(200)
        ]
        file_rows += [
            {**row, "file_name": "again"}
            for row in file_rows
            if row["file_name"] == "007"
        ]
        return {
            "trip_files": file_rows,
            "trip_log": rides
            + other_topic_records
            + self.log(FARES_TOPIC, {0: 30, 1: 30}, self.fare_text),
            "recreated_log": self.log(RIDES_TOPIC, {0: 6, 3: 9}, self.trip_text)
            + other_topic_records,
            "bronze_trips": bronze,
            "silver_trips": silver,
            "gold_days": [
                dict(
                    trip_date=day,
                    total_trips=self.maybe(9),
                    average_tip=self.pick(EDGE_CASE_DOUBLES),
                )
                for day in sorted(days)
            ],
            "load_checkpoints": self.checkpoints(rides, bronze, silver),
            "lake_bronze": [
                {"kafka_value": self.fare_text(), "kafka_timestamp": self.sent_at()}
                for _ in range(150)
            ],
            "lake_silver": [
                {
                    "trip_id": n,
                    "fare": self.pick(EDGE_CASE_DOUBLES),
                    "kafka_timestamp": self.sent_at(),
                }
                for n in self.random.choices([0, 1, 2, 3, 9, 2**40], k=70)
            ],
        }


def write_edge_case_snapshot(folder, seed=1):
    """Write the edge-case snapshot with the rows of each table shuffled."""
    generator = EdgeCaseGenerator(seed)
    tables = generator.tables()
    for rows in tables.values():
        generator.random.shuffle(rows)
    return write_snapshot(folder, **tables)
