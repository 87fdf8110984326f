"""Builders for small test tables. All accounts, payments and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.periods import STEP_ZERO
from tillwatch.schema import FEED_DDL, PAYMENT_COLUMNS, PAYMENT_DDL, PAYMENT_TYPES

Record = dict[str, Any]

SCHEMAS = {
    "payments": f"txn_id bigint, {PAYMENT_DDL}",
    "scored_payments": f"txn_id bigint, {PAYMENT_DDL}, score double",
    "payment_feed": FEED_DDL,
    "payment_lines": "file_name string, line_no bigint, line_text string",
    "fraud_verdicts": (
        "verdict_id bigint, txn_id bigint, decided_at timestamp, channel string, isFraud int, note string"
    ),
    "sessions": "txn_id bigint, device_id bigint, latitude double, longitude double",
}

HEADER = ",".join(PAYMENT_COLUMNS)
DEFAULT_PAYMENT = dict(
    zip(PAYMENT_COLUMNS, (1, "PAYMENT", 10.0, "C1", 100.0, 90.0, "M1", 0.0, 0.0, 0, 0))
)

# Synthetic CSV lines that are deliberately malformed or unusual.
MALFORMED_LINES = (
    "",
    "   ",
    HEADER,
    "export interrupted",
    "\t",
    "# not a comment",
    ",,,,,,,,,,",
    "5,DEBIT,2.5",
    "1.0,PAYMENT,n/a,C1,$12.50,3,M1,0,0,0,0",
    '+7, padded , 1e3 ,"Zoë, Ltd",.5,5.,"M,2",-0,"4",1,0',
    " 7,PAYMENT,12f,C\\1,0x1p3,1,M1,0,0,2147483648,0",
    f"8,TRANSFER,1,C1,1,0,C2,0,1,0,0,{'x' * 5000},more",
)

# Steps spaced exactly at, and just beyond, the 1-, 7- and 30-day window boundaries.
_EDGE_STEPS = (
    None,
    -25,
    -1,
    0,
    1,
    2,
    4,
    23,
    24,
    25,
    48,
    167,
    168,
    169,
    192,
    336,
    400,
    719,
    720,
    721,
    744,
    745,
)
_EDGE_CASE_NAMES = (None, "", "c0", "C0 ", "Zoë, Ltd", "C" * 1100, "～", "\U0001f600")


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after the start of step 0."""
    return STEP_ZERO + timedelta(hours=hours)


def _to_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Build the named input table from records, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(name, records), StructType.fromDDL(SCHEMAS[name])
    )


def _make_payment_records(overrides: Iterable[Record]) -> list[Record]:
    return [
        {"txn_id": txn_id, **DEFAULT_PAYMENT, **override}
        for txn_id, override in enumerate(overrides, 1)
    ]


def payments(spark: SparkSession, *overrides: Record) -> DataFrame:
    """Build payments from the defaults and per-row overrides, with ids starting at 1."""
    return table(spark, "payments", _make_payment_records(overrides))


def scored(
    spark: SparkSession, scores: Iterable[float | None], labels: Iterable[int | None]
) -> DataFrame:
    """Build payments with the given scores and labels, one per step."""
    overrides = (
        {"step": step, "score": pair[0], "isFraud": pair[1]}
        for step, pair in enumerate(zip(scores, labels))
    )
    return table(spark, "scored_payments", _make_payment_records(overrides))


def feed(spark: SparkSession, *overrides: Record) -> DataFrame:
    """Build a payment feed from per-row overrides. ``received_at`` defaults to ``delivery_id`` hours after step 0."""
    timestamped = (
        {"received_at": timestamp_at_hour(override["delivery_id"]), **override}
        for override in overrides
    )
    return table(spark, "payment_feed", _make_payment_records(timestamped))


def csv_line(payment: Record) -> str:
    """Format a payment as a line of the CSV export."""
    fields = (
        "" if payment[name] is None else str(payment[name]) for name in PAYMENT_COLUMNS
    )
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def make_learnable_payments(count: int, hours: int = 48) -> list[Record]:
    """Generate payments, labelling large transfers and rows with a null destination balance as fraud."""
    rng = random.Random(1)
    overrides = []
    for _ in range(count):
        payment_type = rng.choice(PAYMENT_TYPES)
        amount = round(rng.uniform(1, 1000), 2)
        balance = None if rng.random() < 0.05 else rng.uniform(-50, 50)
        overrides.append(
            {
                "step": rng.randrange(hours),
                "type": payment_type,
                "amount": amount,
                "nameOrig": f"C{rng.randrange(200)}",
                "oldbalanceDest": balance,
                "isFraud": int(
                    balance is None or (payment_type == "TRANSFER" and amount > 700)
                ),
            }
        )
    return _make_payment_records(overrides)


def make_edge_case_payments(
    count: int, seed: int = 0, steps: tuple[int | None, ...] = _EDGE_STEPS
) -> list[Record]:
    """Generate payments with nulls in every column, unusual names and values, duplicates and skewed keys.

    One hot account and one hot step are each sampled about a third of the time.
    """
    rng = random.Random(seed)

    def sample_account() -> str | None:
        return (
            "C0"
            if rng.random() < 1 / 3
            else rng.choice([*_EDGE_CASE_NAMES, *(f"C{n}" for n in range(1, 40))])
        )

    def sample_amount() -> float | None:
        return rng.choice(
            [
                None,
                -1.0,
                -7.5,
                0.0,
                0.25,
                1.0,
                2.0,
                3.0,
                3.25,
                100.0,
                101.0,
                101.25,
                4e7,
            ]
        )

    def sample_payment() -> Record:
        step = steps[-1] - 345 if rng.random() < 1 / 3 else rng.choice(steps)
        payment_type = rng.choice(
            [
                *PAYMENT_TYPES,
                "PAYMENT",
                "TRANSFER",
                "CASH_OUT",
                None,
                "payment",
                " DEBIT",
            ]
        )
        labels = rng.choice([0, 0, 0, 0, 0, 0, 1, None]), rng.choice([0, 0, 1, None])
        values = (
            step,
            payment_type,
            sample_amount(),
            sample_account(),
            sample_amount(),
            sample_amount(),
            sample_account(),
            sample_amount(),
            sample_amount(),
            *labels,
        )
        return dict(zip(PAYMENT_COLUMNS, values, strict=True))

    duplicate_rows = [dict.fromkeys(PAYMENT_COLUMNS), DEFAULT_PAYMENT]
    rows = [
        rng.choice(duplicate_rows) if rng.random() < 0.15 else sample_payment()
        for _ in range(count)
    ]
    return [
        {"txn_id": txn_id, **row}
        for txn_id, row in zip(rng.sample(range(10 * count), count), rows)
    ]


def make_edge_case_records() -> dict[str, list[Record]]:
    """Generate all data tables, with tied scores, redeliveries, corrections, conflicting verdicts and malformed lines."""
    rng = random.Random(2)
    payment_rows = make_edge_case_payments(700, seed=3)
    scores = [None, 0.0, 1.0, 0.5, 0.9, 0.9, 0.9, 0.9]
    scored_rows = [
        {**row, "score": rng.choice([*scores, *[rng.random()] * 4])}
        for row in make_edge_case_payments(700, seed=4)
    ]

    feed_txn_ids = [
        None,
        *(row["txn_id"] for row in payment_rows[:60]),
        *range(10_000, 10_200),
    ]
    deliveries = [
        {
            **row,
            "delivery_id": row["txn_id"],
            "received_at": timestamp_at_hour(
                rng.choice([800, rng.randrange(760, 840)])
            ),
            "txn_id": 10_000 if rng.random() < 0.2 else rng.choice(feed_txn_ids),
        }
        for row in make_edge_case_payments(
            400, seed=5, steps=(None, -1, 24, 400, 745, 767, 768, 769, 791, 792, 1113)
        )
    ]
    verdicts = [
        {
            "verdict_id": verdict_id,
            "txn_id": rng.choice(
                [None, -5, scored_rows[0]["txn_id"], *[row["txn_id"]] * 5]
            ),
            "decided_at": timestamp_at_hour(
                (row["step"] or 0) + rng.choice([-1, 0, 1e-4, 5.5, 168, 168.001])
            ),
            "isFraud": rng.choice([0, 1, None]),
            "channel": ("analyst", "Analyst", "", None)[verdict_id % 4],
        }
        for verdict_id, row in zip(
            rng.sample(range(1000), 300), rng.choices(scored_rows[:120], k=300)
        )
    ]
    lines_by_file = {
        "a.csv": [
            HEADER,
            *map(csv_line, make_edge_case_payments(300, seed=6)),
            *MALFORMED_LINES,
        ],
        "misspelt header.csv": ["stepp,kind", *MALFORMED_LINES],
        "blank header.csv": ["", csv_line(DEFAULT_PAYMENT)],
        "header only.csv": [HEADER],
        "_odd/name: 50%+é?.csv": [HEADER, None, None, csv_line(DEFAULT_PAYMENT)],
    }
    coordinates = [
        (0.0, 0.0),
        (90.0, 10.0),
        (10.0, 180.0),
        (10.0, -179.9),
        (48.0, 2.0),
        (90.01, 0.0),
        (None, 3.0),
    ]
    return {
        "payments": payment_rows,
        "scored_payments": scored_rows,
        "payment_feed": deliveries + rng.choices(deliveries, k=60),
        "fraud_verdicts": verdicts + rng.choices(verdicts, k=40),
        "payment_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in lines_by_file.items()
            for line_no, text in enumerate(lines, 1)
            if text is not None
        ],
        "sessions": [
            dict(
                zip(
                    ("txn_id", "device_id", "latitude", "longitude"),
                    (txn_id, device_id, *rng.choice(coordinates)),
                )
            )
            for txn_id, device_id in zip(
                [-5, *(row["txn_id"] for row in payment_rows[30:])],
                cycle([1, 1, None, 2, 3, 4, 5]),
            )
        ],
    }


def write_tables(
    output_dir: Path, records: Mapping[str, list[Record]], models_path: Path
) -> str:
    """Write the input tables to ``output_dir`` as Parquet. Tables without records are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, records.get(name, [])), output_dir / f"{name}.parquet"
        )
    pq.write_table(pq.read_table(models_path), output_dir / "model_trees.parquet")
    return str(output_dir)
