"""Small synthetic input tables with many ties, boundary values, nulls and hot keys."""

import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from pulselake.functions.times import MILLISECOND, to_micros
from pulselake.schemas import EVENT_TYPES, SERVICES
from pulselake.sources.datasets import DATASETS
from tests.builders import ABSENT, make_df, json_record

Row = dict[str, Any]

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    "a",
    "A",
    "a ",
    "\xe9",
    "e\u0301",
    "x" * 1000,
    "\uff5e",
    "\U0001f600",
]
HOT_ID = "evt-000000000000"

# Cutoff times used by the saved queries, and offsets that hit their thresholds exactly.
BASE_TIMES = [
    "02-27T00",
    "02-28T14",
    "02-28T15",
    "02-28T22",
    "03-01T00",
    "03-02T00",
    "03-03T00",
]
MINUTE_OFFSETS = [-30, -10, -5, -1, 0, 0, 0, 1, 5, 10, 30, 60]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    rng = random.Random(seed)
    ids = EDGE_CASE_NAMES + [f"e{n}" for n in range(150)]
    history = [
        _random_event(rng, rng.choice([HOT_ID, *rng.sample(ids, 2)]))
        for _ in range(500)
    ]
    history += [_conflicting_copy(rng, row) for row in rng.sample(history, 200)]
    unique_ids = [HOT_ID, *EDGE_CASE_NAMES, *(f"e{n}" for n in range(900))]
    return {
        "event_history": history,
        "stored_events": [_random_event(rng, event_id) for event_id in unique_ids],
        "events_extended": [
            _make_extended_event(rng, row) for row in rng.choices(history, k=300)
        ],
        "events_v1": [_make_v1_event(rng, row) for row in rng.choices(history, k=300)],
        "event_lines": [
            _random_line(rng, 3 * index, row) for index, row in enumerate(history)
        ],
        "api_requests": rng.choices(
            [_random_request(rng, request_id) for request_id in range(300)], k=400
        ),
    }


def write_tables(
    spark: SparkSession, tables: Mapping[str, list[Row]], data_dir: Path
) -> str:
    """Write every dataset to `data_dir` as Parquet; those missing from `tables` are empty."""
    for name, schema in DATASETS.items():
        arrow_table = make_df(spark, tables.get(name, []), schema).toArrow()
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    base_time = datetime.fromisoformat(f"2025-{rng.choice(BASE_TIMES)}").replace(
        tzinfo=UTC
    )
    return base_time + _random_offset(rng)


def _random_offset(rng: random.Random) -> timedelta:
    return timedelta(
        minutes=rng.choice(MINUTE_OFFSETS), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _random_event(rng: random.Random, event_id: str) -> Row:
    event_ts = _random_timestamp(rng)
    return {
        "event_id": event_id,
        "event_ts": event_ts,
        "service": rng.choice(
            [None, "search", "search", "auth", "payments", "checkout"]
        ),
        "event_type": rng.choice(EVENT_TYPES),
        "latency_ms": rng.choice(
            [None, -7, 0, 1, 150, 2**20, 2**40, rng.randrange(3 * 2**20)]
        ),
        "status_code": rng.choice([None, 100, 199, 200, 200, 200, 204, 299, 300, 599]),
        "user_id": rng.choice(["hot", *rng.sample(EDGE_CASE_NAMES, 2)]),
        "processed_at": event_ts
        + _random_offset(rng)
        + timedelta(days=rng.choice([0, 0, 0, 0, 2])),
        "processed_by": rng.choice(EDGE_CASE_NAMES),
    }


def _conflicting_copy(rng: random.Random, row: Row) -> Row:
    column = rng.choice(list(row))
    return row | {column: _random_event(rng, row["event_id"])[column]}


def _make_extended_event(rng: random.Random, row: Row) -> Row:
    client = {"platform": rng.choice([None, "", "ios", "unknown"]), "app_version": None}
    return row | {
        "region": rng.choice([None, "", "eu", "EU", "unknown"]),
        "attempt": rng.choice([None, 1, 3]),
        "client": rng.choice([None, client]),
        "tags": rng.choice([None, [], ["b", None, "b"]]),
    }


def _make_v1_event(rng: random.Random, row: Row) -> Row:
    latency = row["latency_ms"]
    return {
        "event_key": row["event_id"] + rng.choice(["", "", "", "-retired"]),
        "epoch_ms": to_micros(row["event_ts"]) // to_micros(MILLISECOND),
        "service_name": row["service"] and row["service"].upper(),
        "phase": row["event_type"].removeprefix("request_"),
        "latency_s": None if latency is None else Decimal(min(latency, 10**11)) / 1000,
        "http_status": rng.choice(
            [str(row["status_code"])] * 6 + ["000", "600", " 200", "200\n"]
        ),
        "user_id": row["user_id"],
        "node": None,
        "loaded_at": row["processed_at"],
    }


def _random_line(rng: random.Random, line_id: int, row: Row) -> Row:
    fields = {name: row[name] for name in list(row)[:7]} | {"event_ts": ABSENT}
    fields["timestamp"] = row["event_ts"].isoformat()
    # Deliberately corrupt some records to exercise validation.
    corruptions = [
        {"service": "shipping"},
        {"user_id": ABSENT},
        {"latency_ms": "slow"},
        {"extra": [{}]},
    ]
    for corruption in rng.sample(corruptions, rng.choice([0, 0, 0, 1, 2])):
        fields |= corruption
    text = json_record(**fields)
    edge_case_lines = ["\N{BYTE ORDER MARK}" + text, "\N{LINE SEPARATOR}"]
    return {
        "line_id": line_id,
        "file_name": rng.choice(
            [".hidden", "007", "a.gz", f"{row['processed_at'].date()}.jsonl"]
        ),
        "producer": rng.choice([None, "", "p1", "p1", "P1"]),
        "received_at": row["processed_at"],
        "raw": rng.choice(
            [text] * 20 + ["", text[:40], text * 2, "[]", *edge_case_lines]
        ),
    }


def _random_request(rng: random.Random, request_id: int) -> Row:
    endpoints = [
        "list_events",
        "get_event",
        "list_metrics",
        "aggregate_metrics",
        "GET_EVENT",
    ]
    return {
        "request_id": request_id,
        "requested_at": _random_timestamp(rng),
        "endpoint": rng.choice(endpoints),
        "event_id": rng.choice(
            [None, HOT_ID, HOT_ID, "unknown", rng.choice(EDGE_CASE_NAMES)]
        ),
        "service": rng.choice([None, None, None, "", "AUTH", *SERVICES]),
        "event_type": rng.choice([None, None, None, "", "buckets", *EVENT_TYPES]),
        "start_ts": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        "end_ts": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        "response_ms": rng.choice([None, None, 0, 5, 2**33]),
        "server_error": rng.choice([None, False, True]),
    }
