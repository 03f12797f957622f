"""Read tables from a data directory or a warehouse database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators.frames import broadcast_if_small
from wagemill.operators.validation import validate_rows, loadable
from wagemill.operators.wide import (
    DEFAULT_DEPARTMENT_COUNT,
    ReportFilter,
    build_default_filter,
    wide_rows,
)
from wagemill.schema import TABLE_SCHEMAS, WIDE_TABLES, Warehouse
from wagemill.sources.database import Database, get_database
from wagemill.sources.warehouse_store import WarehouseStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of text that is much more expensive to parse than to shuffle.

    Repartition only if there are too few input splits to use half the cores, so large tables are never shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_loadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of `load_rows` that pass validation, cast to the warehouse types."""
    return loadable(validate_rows(read_for_parsing(spark, data_dir, "load_rows")))


def read_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = Warehouse._fields
) -> Warehouse:
    """Read the given tables from the warehouse published to `data_dir`, falling back to plain Parquet tables there.

    `data_dir` may also be the JDBC URL of a database containing the tables, which is never written to.
    """
    if is_database(data_dir):
        return read_database(get_database(spark, data_dir), tables)
    store = WarehouseStore(spark, str(data_dir))
    if store.exists():
        return store.read(tables)
    return Warehouse(**{name: read_table(spark, data_dir, name) for name in tables})


def read_database(
    database: Database, tables: Sequence[str] = Warehouse._fields
) -> Warehouse:
    """Read database tables. JDBC has no file size statistics, so measure departments and titles and broadcast if small."""
    warehouse = database.read_warehouse(tables)
    lookup_tables = {
        name: df
        for name, df in warehouse.tables().items()
        if name in ("departments", "job_titles")
    }
    return warehouse._replace(
        **{name: broadcast_if_small(df) for name, df in lookup_tables.items()}
    )


def is_database(data_dir: str) -> bool:
    return str(data_dir).startswith("jdbc:")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_warehouse(spark, data_dir, ["compensation"]).compensation


def read_wide(
    spark: SparkSession, data_dir: str, departments: Sequence[str] = ()
) -> DataFrame:
    """Read the wide view of the warehouse in `data_dir`, optionally filtered by department."""
    if (
        not is_database(data_dir)
        and (store := WarehouseStore(spark, str(data_dir))).exists()
    ):
        return store.read_wide(departments)
    return wide_rows(read_warehouse(spark, data_dir, WIDE_TABLES), departments)


def read_filtered_wide(
    spark: SparkSession, data_dir: str, report_filter: ReportFilter
) -> DataFrame:
    """Read the wide rows matching `report_filter`. All predicates are pushed down below the fact-employee join."""
    return report_filter.of(read_wide(spark, data_dir, report_filter.departments))


def read_default_filter(spark: SparkSession, data_dir: str) -> ReportFilter:
    """Run `build_default_filter` on a growing set of departments until enough have rows, avoiding the full join."""
    names_df = (
        read_warehouse(spark, data_dir, ["departments"])
        .departments.select("name")
        .dropna()
        .orderBy("name")
    )
    limit = 2 * DEFAULT_DEPARTMENT_COUNT
    while True:
        candidates = [row.name for row in names_df.take(limit)]
        report_filter = build_default_filter(read_wide(spark, data_dir, candidates))
        if (
            len(report_filter.departments) == DEFAULT_DEPARTMENT_COUNT
            or len(candidates) < limit
        ):
            return report_filter
        limit *= 4


def read_staged(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the staged employees and facts, before any constraints are enforced."""
    return Warehouse(
        **{
            name: read_table(spark, data_dir, f"staged_{name}")
            for name in ("employees", "compensation")
        }
    )
