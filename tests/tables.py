"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import SCHEMAS

NAN, INF = math.nan, math.inf


def day(offset: float) -> datetime:
    return datetime(2019, 1, 1, tzinfo=UTC) + timedelta(days=offset)


class DataFolder:
    """A directory of Parquet tables in which each append writes a new part file."""

    def __init__(self, path: Path):
        path.mkdir(parents=True, exist_ok=True)
        self.path = str(path)

    def add(self, table_name: str, rows, without=()) -> str:
        """Append rows given as dicts (omitted columns are null) or as tuples in schema order."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, schema).drop_columns(list(without))
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
        return self.path


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, key: str) -> dict:
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def close(left, right) -> bool:
    """Return whether two values or nested lists are equal within floating-point tolerance. Null matches only null."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def _sort_rows(rows: list[dict]) -> list[tuple]:
    """Sort rows with float and list columns last in the sort key, so rounding errors do not misalign them."""
    inexact_columns = {
        name
        for row in rows
        for name, value in row.items()
        if isinstance(value, (float, list))
    }
    sorted_rows = sorted(
        rows,
        key=lambda row: repr(
            [row[name] for name in sorted(row, key=inexact_columns.__contains__)]
        ),
    )
    return [tuple(row.items()) for row in sorted_rows]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for left, right in zip(_sort_rows(actual), _sort_rows(expected)):
        assert close(left, right), f"\n{left}\n{right}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(records(result_df), expected.to_pylist())


class SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-run."""

    @classmethod
    def now(cls, *_):
        raise cls("stopped on purpose")


def crash_at_upsert(table_name: str, after: bool = False):
    """Return a context manager that raises SimulatedCrash just before or after an upsert to the named table."""
    original_upsert = KeyedTable.upsert

    def upsert_with_crash(table: KeyedTable, *args) -> None:
        should_crash = table.path.endswith(table_name)
        if after or not should_crash:
            original_upsert(table, *args)
        if should_crash:
            SimulatedCrash.now()

    return patch.object(KeyedTable, "upsert", upsert_with_crash)
