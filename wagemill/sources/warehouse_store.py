"""Parquet warehouse storage, with facts partitioned by year and atomic commits across all five tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wagemill.operators.frames import union_all
from wagemill.operators.wide import wide_rows
from wagemill.schema import TABLE_SCHEMAS, WIDE_TABLES, Warehouse
from wagemill.session import run_concurrently
from wagemill.sources.releases import ReleaseStore, get_committed_path, write_once

AuditCallback = Callable[[Warehouse], None]
ProgressCallback = Callable[[str], None]
Segments = dict[str, list[dict]]


class WarehouseStore:
    """A snapshot of a warehouse directory as of this object's creation or last write.

    Each table is a list of segments, one per write, so appending rows or replacing a year writes only
    the new rows. Use `replace(read())` to compact each table into a single segment.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.releases = ReleaseStore(spark, root)
        self._release = self.releases.latest()

    def exists(self) -> bool:
        return self._release.number > 0

    def read(self, tables: Sequence[str] = Warehouse._fields) -> Warehouse:
        return self._open({table: self._segments()[table] for table in tables})

    def save_wide(self) -> None:
        """Materialize the wide view so that reports can skip the join until the tables next change."""
        wide_df = wide_rows(self.read(WIDE_TABLES)).sortWithinPartitions(
            "fiscal_year", "department"
        )
        write_once(wide_df, self._wide_root(), partition_by="fiscal_year")

    def read_wide(self, departments: Sequence[str] = ()) -> DataFrame:
        """Read the wide view materialized for this release, or join the tables if there is none."""
        materialized_path = get_committed_path(self._spark, self._wide_root())
        if not materialized_path:
            return wide_rows(self.read(WIDE_TABLES), departments)
        schema = wide_rows(self.read(WIDE_TABLES)).schema
        wide_df = (
            self._spark.read.schema(schema)
            .parquet(materialized_path)
            .select(*schema.names)
        )
        return (
            wide_df.filter(col("department").isin(*departments))
            if departments
            else wide_df
        )

    def replace(
        self,
        warehouse: Warehouse,
        audit: AuditCallback | None = None,
        on_table_start: ProgressCallback | None = None,
    ) -> Warehouse:
        """Replace all five tables. `audit` receives the written tables and can raise to abort the commit."""
        segments = self._write(warehouse, on_table_start)
        written_tables = self._open(segments)
        if audit:
            audit(written_tables)
        self._publish(segments)
        return written_tables

    def append(
        self,
        new_rows: Warehouse,
        replacing_year: int | None = None,
        audit: AuditCallback | None = None,
    ) -> None:
        """Append rows to the tables, logically deleting the existing facts for `replacing_year` in the same commit.

        `audit` receives the newly written rows and can raise to abort the commit.
        """
        segments = self._segments()
        new_segments = self._write(new_rows)
        if audit:
            audit(self._open(new_segments))
        if replacing_year is not None:
            segments["compensation"] = [
                segment
                | {
                    "retired_years": sorted(
                        {*segment.get("retired_years", ()), replacing_year}
                    )
                }
                for segment in segments["compensation"]
            ]
        self._publish(
            segments
            | {
                table: segments[table] + appended
                for table, appended in new_segments.items()
            }
        )

    def _wide_root(self) -> str:
        return self.releases.path(f"wide/{self._release.number}")

    def _segments(self) -> Segments:
        if "compensation" not in self._release.manifest:
            self._release = self.releases.require(*Warehouse._fields)
        return dict(self._release.manifest)

    def _publish(self, segments: Segments) -> None:
        self._release = self.releases.publish(segments, after=self._release)

    def _write(
        self, warehouse: Warehouse, on_table_start: ProgressCallback | None = None
    ) -> Segments:
        run_dir = self.releases.new_folder()

        def write_table(table: str, df: DataFrame) -> None:
            if on_table_start:
                on_table_start(table)
            partition_column = "fiscal_year" if table == "compensation" else None
            df.write.parquet(
                self.releases.path(f"{run_dir}/{table}"), partitionBy=partition_column
            )

        run_concurrently(
            self._spark,
            *(partial(write_table, *item) for item in warehouse.tables().items()),
        )
        return {table: [{"path": f"{run_dir}/{table}"}] for table in warehouse.tables()}

    def _open(self, segments: Segments) -> Warehouse:
        def read_segment(
            table: str, path: str, retired_years: list[int] | None = None
        ) -> DataFrame:
            schema = StructType.fromDDL(TABLE_SCHEMAS[table])
            df = (
                self._spark.read.schema(schema)
                .parquet(self.releases.path(path))
                .select(*schema.names)
            )
            return (
                df.filter(~col("fiscal_year").isin(retired_years))
                if retired_years
                else df
            )

        return Warehouse(
            **{
                table: union_all(
                    read_segment(table, **segment) for segment in segments[table]
                )
                for table in segments
            }
        )
