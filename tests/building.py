"""Build test DataFrames and landing directories. All symbols, names and figures are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelhouse.sources.feeds import FEEDS
from panelhouse.sources.landing import SCHEMAS

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Edge-case values, looked up by column name with a fallback to data type.
_EDGE_CASE_VALUES = {
    "vendor_cd": [
        None,
        "",
        "A000010\n",
        "a000010",
        "A00001",
        "I.001",
        "Ix001",
        "A000010",
    ],
    "base_dt": [
        None,
        day("1999-12-30"),
        day("2025-03-31"),
        day("2023-12-31"),
        day("2024-06-28"),
    ],
    "recv_ts": [
        parse_timestamp(t)
        for t in ("2023-03-12T02:30", "2024-04-02", "1999-06-01", "2025-02-01")
    ],
    "lo": [
        None,
        "2023-02-30",
        "2023-13",
        "2024-05\n",
        "1999",
        "2031-01-01",
        "2000-01",
        "2023-0",
    ],
    "hi": [None, "", "2000", "9999", "20240229", "2023-5-1"],
    "start_offset": [None, "-0", "007", "+1", "999999999", "1000000000", "-300", "2Y"],
    "freq": [None, "", "q", "ME", "Q"],
    "bigint": [None, 0, -7, 10**15],
    "int": [None, 0],
    "double": [None, float("nan"), float("inf"), float("-inf"), 0.0, -1.0, -1.5],
    "string": [None, ""],
    "boolean": [None, True],
}


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_landing(output_dir: Path, **sources: list[Mapping]) -> str:
    """Write rows to a landing directory, generating missing IDs and leaving other sources empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [
            {"resp_id": i, "delivery_id": i, **r}
            for i, r in enumerate(sources.get(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def response(
    feed: str,
    list_id: str | None,
    body: list[dict] | str,
    trade_dt: str = "2021-02-26",
    fetched_at: str = "2021-02-27",
    page_no: int = 1,
) -> dict:
    """Build a raw response row from a list of records or an arbitrary text body."""
    return {
        "feed": feed,
        "list_id": list_id,
        "trade_dt": day(trade_dt),
        "page_no": page_no,
        "fetched_at": parse_timestamp(fetched_at),
        "body": body if isinstance(body, str) else json.dumps({"rows": body}),
    }


def listed(
    code: str | None, name: str | None, sector: str | None = "화학", cap: str = "1,000"
) -> dict:
    """Build an exchange listing record."""
    return {
        "ISU_SRT_CD": code,
        "ISU_ABBRV": name,
        "MKT_TP_NM": "KOSPI",
        "IDX_IND_NM": sector,
        "MKTCAP": cap,
    }


def make_delivery(
    vendor_cd: str | None, base_dt: str | None, recv_ts: str, **extra_fields
) -> dict:
    """Build a raw vendor feed row."""
    base_date = day(base_dt) if base_dt else None
    return {
        "vendor_cd": vendor_cd,
        "base_dt": base_date,
        "recv_ts": parse_timestamp(recv_ts),
        **extra_fields,
    }


def write_dirty_landing(source_dir: str, output_dir: Path) -> str:
    """Write a shuffled copy of a landing directory with edge-case values and extra duplicates."""
    rng = random.Random(7)
    sources = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for name in ("range_requests", *(feed.source for feed in FEEDS)):
        key, *columns = SCHEMAS[name]
        rows = list({row[key]: row for row in sources[name]}.values())
        for row in rng.sample(rows, len(rows) // 12):
            column = rng.choice(columns)
            row[column] = rng.choice(
                _EDGE_CASE_VALUES.get(column)
                or _EDGE_CASE_VALUES[SCHEMAS[name][column]]
            )
        sources[name] = rows
    for name, rows in sources.items():
        if name != "range_requests":
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
    return write_landing(output_dir, **sources)
