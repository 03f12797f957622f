"""Helpers for building small test tables and comparing results."""

import csv
import json
import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wagemill.schema import TABLE_SCHEMAS

NOON = datetime(2024, 2, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(17,2)": pa.decimal128(17, 2),
}


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def _to_arrow_table(schema: str, rows) -> pa.Table:
    columns = re.findall(
        r"(\w+) (\w+(?:\(\d+,\d+\))?)", TABLE_SCHEMAS.get(schema, schema)
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(dict(columns), row)) for row in rows
    ]
    arrays = {}
    for name, dtype in columns:
        values = [row.get(name) for row in rows]
        arrays[name] = pa.array(
            list(map(money, values)) if "decimal" in dtype else values,
            _ARROW_TYPES[dtype],
        )
    return pa.table(arrays)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a table name or DDL schema and dict or tuple rows. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables) -> str:
    """Write the tables as Parquet and return the data directory. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_table(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_payroll_warehouse(data_dir: Path, records) -> str:
    """Write a warehouse with one fact row per record and return the data directory.

    Each record is a dict of dimension values, fiscal year and amounts. Fact IDs start at 1.
    A record without a name is treated as a distinct employee.
    """
    departments = {}
    titles = {}
    employees = {}
    facts = []
    for fact_id, record in enumerate(records, 1):
        department_id = departments.setdefault(
            record.get("department", "Fire"), len(departments) + 1
        )
        title_id = titles.setdefault(record.get("job_title", "Clerk"), len(titles) + 1)
        employee_id = employees.setdefault(
            (record.get("name", f"Person {fact_id}"), department_id, title_id),
            len(employees) + 1,
        )
        facts.append(
            {"id": fact_id, "employee_id": employee_id, "fiscal_year": 2021} | record
        )
    return write_tables(
        data_dir,
        departments=[(key, name) for name, key in departments.items()],
        job_titles=[(key, title) for title, key in titles.items()],
        fiscal_years=[(year,) for year in {fact["fiscal_year"] for fact in facts}],
        employees=[(key, *employee) for employee, key in employees.items()],
        compensation=facts,
    )


def page(
    page_id: int,
    records,
    skip: int = 0,
    resource: int = 1,
    year: int = 2021,
    status: int | None = 200,
) -> tuple:
    """Build a `feed_pages` row from a list of records or a raw response body."""
    body = (
        json.dumps({"odata.metadata": "m", "value": records})
        if isinstance(records, list)
        else records
    )
    return page_id, year, resource, skip, NOON, status, body


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_csv_rows(csv_dir: Path) -> list[list[str]]:
    """Read CSV part files without Spark, as an external consumer would. Return the header, then the records."""
    parts = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    assert parts and all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def without_broadcasts(spark: SparkSession):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings_changed(spark, settings)


def executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final adaptive physical plan."""
    df.collect()
    return executed_plan(df)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
        return left == right

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
