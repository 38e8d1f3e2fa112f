"""Helpers to build small tables and to compare results."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path
from uuid import UUID, uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rangefold import SCHEMAS, ParquetLog

NOON = datetime(2025, 4, 1, 12)
IN, OUT = "UserRegistered", "UserUnregistered"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def make_uuid(number):
    return str(UUID(int=(0xABCDEF << 104) + number % 2**64))


def event(log_id, event_type, event_time=NOON, metadata=None, **payload):
    """Build an event log row."""
    return (
        log_id,
        make_uuid(log_id),
        event_type,
        metadata,
        json.dumps(payload),
        event_time,
        None,
    )


def view(event_id, user_id, day=1):
    """Build a view log row timestamped at noon UTC on the given day of April 2025."""
    return (event_id, utc(2025, 4, day, 12), user_id, 0.5)


def arrow_table(schema, rows):
    columns = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], rows), Path(folder, f"{name}.parquet")
        )
    return str(folder)


class AppendableTestLog(ParquetLog):
    """A directory-backed Parquet log that tests append to one file at a time."""

    def __init__(self, spark, folder, table):
        path = Path(folder, f"{table}.parquet")
        path.mkdir(parents=True)
        super().__init__(spark, path, SCHEMAS[table], SCHEMAS[table].split()[0])

    def add(self, *rows):
        staging_path = Path(self.path, f".{uuid4().hex}")
        pq.write_table(arrow_table(self.schema, rows), staging_path)
        staging_path.rename(Path(self.path, f"{uuid4().hex}.parquet"))
        return self


def _cast_to_utc(table):
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if getattr(field.type, "tz", None)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    table = _cast_to_utc((df.select(*columns) if columns else df).toArrow())
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir, **dataframes):
    """Open a DuckDB connection with views for the tables in data_dir and any given DataFrames."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def assert_equals_sql(df, sql, data_dir):
    """Assert that schema and rows match a DuckDB query, in any row order, with float tolerance."""
    actual, expected = _cast_to_utc(df.toArrow()), _cast_to_utc(
        connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
    assert actual.schema == expected.schema, data_dir
    assert actual.num_rows == expected.num_rows, data_dir
    exact_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert (
            actual_row == expected_row
        ), f"{actual_row} != {expected_row} in {data_dir}"
    for name in set(actual.column_names) - set(exact_cols):
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-9)


def check_concurrently(items, check):
    """Check all items concurrently, since small Spark jobs spend most of their time waiting."""
    with ThreadPoolExecutor(len(items)) as pool:
        list(pool.map(check, items))


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "gave up waiting"
        time.sleep(0.05)


def get_physical_plan(df):
    """Return the physical plan as text, before any adaptive query execution changes."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_scan_metrics(df):
    """Execute a DataFrame that is a single filtered scan and return its file and row counts."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached data held by executors."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        env.blockManager().master().removeRdd(rdd_id, True)
