"""Small synthetic event logs for tests. Malformed values are intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.features.events import prepare, filter_valid_time
from riskloom.schema import AMOUNT, EVENT_TIME, LABEL_SCHEMA, LOG_SCHEMA

HOT_CUSTOMER_ID = 7

INVALID_TIMESTAMPS = (
    "",
    "unknown",
    "2024-02-30 10:15:00",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00:60",
    "0000-01-01 00:00:00",
    "2024-03-05T10:00:00",
    "2024-3-5 10:00:00",
    " 2024-03-05 10:00:00",
    "2024-03-05 10:00:00\n",
    "2024-03-05 10:00:0Z",
    "2024-03-05 10:00:00.5",
    "2024-03-05",
)

_COLUMN_VALUES = {
    "session_id": [None] * 12 + [0, 0, -1, *range(100, 115)],
    AMOUNT: [None] * 5 + [0.0, 0.0, -1.0, -250.0, 1.0, 99.0, 100.0, 100.0, 4200.0, 1e9],
    "event_type_nm": [
        None,
        "pay",
        "pay",
        "pay",
        "Pay",
        "pay ",
        "login",
        "login",
        "",
        "it's",
    ],
    "event_desc": [None, *range(30)],
    "channel_indicator_type": [None, 1, 1, 2, 4],
    "channel_indicator_sub_type": [None, 0, 10, 11],
    "currency_iso_cd": [None, None, 311, 311, 840],
    "mcc_code": [None] * 6 + ["", "0317", "317", " 317", *map(str, range(4000, 4012))],
    "pos_cd": [None, None, 0, 7, 81],
    # The last two are the same word in composed (NFC) and decomposed (NFD) Unicode.
    "accept_language": [None, None, "", "x" * 3000, "caf\u00e9", "cafe\u0301"],
    "browser_language": [None, None, "", "xx", "XX"],
    "timezone": [None, 0, 3, 3, -5],
    "operating_system_type": [None, 0, 7],
    "device_system_version": [None, "", " ", "null", "14.2"],
    "developer_tools": [None, "0", "1", "true", ""],
    "phone_voip_call_state": [None, 0, 0, 1, 9],
    "web_rdp_connection": [None, None, 0, 1, -1],
    "compromised": [
        None,
        "0",
        "1",
        "+1",
        "001",
        "2",
        "-128",
        "128",
        "1.0",
        " 1",
        "n/a",
        "",
    ],
}

# Time gaps at and adjacent to every threshold and window boundary.
_TIME_GAPS_SECONDS = (
    0,
    0,
    1,
    9,
    10,
    59,
    60,
    299,
    300,
    1800,
    3600,
    86399,
    86400,
    86401,
    604799,
    604800,
)

# Row count and start timestamps per split, covering a leap day and an hour skipped by DST.
_PERIODS = {
    "pretrain": (90, ("1969-12-31 23:59:30", "2023-12-25 12:00:00")),
    "train": (
        260,
        (
            "2023-12-31 23:00",
            "2024-02-29 23:59",
            "2024-03-10 02:00",
            "2024-04-30 23:59:50",
        ),
    ),
    "pretest": (60, ("2024-06-01 08:00:00", "2024-07-02 00:00:00")),
    "test": (90, ("2024-07-09 00:00:00",)),
}


def row(
    event_id: int, time: str | None = "2024-01-01 10:00:00", **values: object
) -> dict:
    """Build a raw log row, defaulting to customer 1 and file 1. Omitted columns load as null."""
    return {
        "customer_id": 1,
        "event_id": event_id,
        EVENT_TIME: time,
        "file_no": 1,
        **values,
    }


def to_arrow(rows: Iterable[Mapping], schema: StructType = LOG_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_raw_log(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows), LOG_SCHEMA)


def make_events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return filter_valid_time(prepare(make_raw_log(spark, rows)))


def labels_to_arrow(labels: Iterable[Sequence[int]]) -> pa.Table:
    return to_arrow(
        (dict(zip(LABEL_SCHEMA.names, label)) for label in labels), LABEL_SCHEMA
    )


def make_labels(spark: SparkSession, labels: Iterable[Sequence[int]]) -> DataFrame:
    return spark.createDataFrame(labels_to_arrow(labels), LABEL_SCHEMA)


def column(df: DataFrame, name: str, order_by: str = "event_id") -> list:
    return [
        record[name]
        for record in sorted(df.collect(), key=lambda record: record[order_by])
    ]


def write_edge_case_logs(output_dir: Path) -> None:
    """Write all five tables with nulls, malformed values, ties, a hot key and heavy duplication."""
    rng = random.Random(11)
    logs = {
        split: _generate_edge_case_log(rng, n_rows, starts)
        for split, (n_rows, starts) in _PERIODS.items()
    }
    train = logs["train"]
    train += [
        row(5000 + i, time, file_no=9) for i, time in enumerate(INVALID_TIMESTAMPS[:3])
    ]
    train += [row(5100, customer_id=40, **{AMOUNT: 5.0})]
    train += [row(5200 + i, customer_id=41, **{AMOUNT: 333333.0}) for i in range(7)]
    logs["pretest"] += [
        row(5300, None, file_no=4),
        row(5301, file_no=4, customer_id=42),
    ]
    # A chain of four customers, connected to customer 1 through shared sessions.
    logs["test"] += [
        row(5400 + i, customer_id=50 + i // 2, session_id=900 + (i + 1) // 2)
        for i in range(8)
    ]
    logs["test"].append(row(5410, session_id=900))

    payment = {"session_id": 100, "mcc_code": "0317", AMOUNT: 100.0}
    duplicate_row = row(
        5500, "2024-03-10 02:30:00", customer_id=HOT_CUSTOMER_ID, **payment
    )
    labels = [
        (event["customer_id"], event["event_id"], int(rng.random() < 0.3))
        for event in [duplicate_row, *rng.sample(train, 150), *rng.sample(train, 30)]
    ]
    labels += [(999, train[0]["event_id"], 1), (1, -5, 1)]
    train += [duplicate_row] * (len(train) // 2)

    for split, rows in logs.items():
        rng.shuffle(rows)
        pq.write_table(to_arrow(rows), output_dir / f"txn_{split}.parquet")
    pq.write_table(labels_to_arrow(labels), output_dir / "txn_labels.parquet")


def _generate_edge_case_log(
    rng: random.Random, n_rows: int, starts: Sequence[str]
) -> list[dict]:
    times = [datetime.fromisoformat(start) for start in starts]
    rows = []
    # Event IDs are reused across splits and are independent of both time and customer.
    for event_id in rng.sample(range(1000), n_rows):
        times.append(
            rng.choice(times) + timedelta(seconds=rng.choice(_TIME_GAPS_SECONDS))
        )
        time = (
            rng.choice([None, *INVALID_TIMESTAMPS])
            if rng.random() < 0.08
            else str(times[-1])
        )
        rows.append(
            row(
                event_id,
                time,
                customer_id=rng.choice([HOT_CUSTOMER_ID] * 6 + [-3, 0, 1, 2, 3, 2**40]),
                file_no=rng.choice([1, 1, 1, 2, 10]),
                **{name: rng.choice(values) for name, values in _COLUMN_VALUES.items()},
            )
        )
    return rows + rng.choices(rows, k=n_rows // 10)
