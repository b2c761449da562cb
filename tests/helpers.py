"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.plans.catalog import prepend_shared_steps
from landfall.schema import ARRIVAL_FIELDS, ARRIVALS_SCHEMA, MESSAGE_SCHEMA, MONTH_NAMES
from landfall.sources.raw_tables import SCHEMAS, table_path

START = datetime(2025, 3, 1, tzinfo=UTC)

VALID_RECORD = {
    "anio": "2020",
    "mes": "Enero",
    "nacionalidad": "Perú",
    "codigo_iso": "604",
    "femenino": "4",
    "masculino": "6",
    "indefinido": None,
    "total": "10",
    "latitud_longitud": "-9.19,-75.02",
}


def make_arrow_table(data: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in data], schema)


def make_df(spark: SparkSession, data: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(data, ddl), ddl)


def make_record_rows(overrides: list[dict]) -> list[tuple]:
    """Build raw rows with IDs from 1 by applying each dict of field overrides to `VALID_RECORD`."""
    return [
        (row_id, *[{**VALID_RECORD, **override}[name] for name in ARRIVAL_FIELDS])
        for row_id, override in enumerate(overrides, start=1)
    ]


def records(spark: SparkSession, overrides: list[dict]) -> DataFrame:
    return make_df(spark, make_record_rows(overrides), ARRIVALS_SCHEMA)


def make_monthly_overrides(
    nationality: str, totals: Iterable[float | None], first_year: int
) -> list[dict]:
    """Build `records` overrides for one nationality's series from January; None skips a month."""
    return [
        {
            "nacionalidad": nationality,
            "anio": str(first_year + month_index // 12),
            "mes": MONTH_NAMES[month_index % 12],
            "total": str(int(total)),
        }
        for month_index, total in enumerate(totals)
        if total is not None
    ]


def make_code_list(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Build a country code lookup table with sequential codes starting at `001`."""
    entries = [(f"{code:03d}", name, None) for code, name in enumerate(names, start=1)]
    return make_df(spark, entries, SCHEMAS["country_codes"])


def make_message(
    offset: int, payload: dict | str | bytes | None, minutes: float = 0, shard: int = 0
):
    """Build a message row with a send time `minutes` after `START`."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    return shard, offset, START + timedelta(minutes=minutes), payload


def messages(spark: SparkSession, message_rows: list[tuple]) -> DataFrame:
    return make_df(spark, message_rows, MESSAGE_SCHEMA)


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(files).create_view(name)
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query on the raw tables and the library's shared SQL steps; return its rows."""
    return rows(
        open_duckdb(data_dir).sql(prepend_shared_steps(statement)).to_arrow_table()
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_row_sort_key)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual_table), rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_double, expected_row))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _approx_if_double(value):
    is_double = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True) if is_double else value


def _row_sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (2,)
        return (1,) if isinstance(value, float) and math.isnan(value) else (0, value)

    return [value_sort_key(value) for value in row]
