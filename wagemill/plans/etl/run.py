"""End-to-end ETL orchestration. Each step reads the files written by the previous step."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wagemill.errors import ConfigurationError, MissingInputError
from wagemill.functions.money import money_sum
from wagemill.operators.wide import WIDE_COLUMNS, wide_rows
from wagemill.plans.etl.extract import extract, read_landed
from wagemill.plans.etl.load import load
from wagemill.plans.etl.transform import read_clean, transform
from wagemill.schema import Warehouse
from wagemill.session import new_scratch_path
from wagemill.sources.headers import ALIASES
from wagemill.sources.raw import RawYears, read_raw_tables
from wagemill.sources.tables import read_for_parsing
from wagemill.sources.warehouse_store import ProgressCallback, WarehouseStore

STEPS = {
    "extract": ["extract"],
    "transform": ["transform"],
    "load": ["load"],
    "etl": ["extract", "transform", "load"],
}


def plan_steps(names: Sequence[str]) -> list[str]:
    """Expand step names into individual steps, preserving order. Defaults to all three steps if empty."""
    if unknown := [name for name in names if name not in STEPS]:
        raise ConfigurationError(
            f"Unknown steps {unknown}: choose from {', '.join(STEPS)}"
        )
    return [step for name in names or ["etl"] for step in STEPS[name]]


@dataclass(frozen=True)
class EtlPipeline:
    """ETL pipeline over a root directory containing `raw`, `clean` and `warehouse`.

    `pages` is the input to the extract step. `raw` and `clean` override the previous step's output, so
    a run can start from external yearly files or clean rows. In `strict` mode, an incomplete resource
    or invalid row fails the job instead of being excluded.
    """

    spark: SparkSession
    root: str
    pages: DataFrame | None = None
    raw: RawYears | None = None
    clean: DataFrame | None = None
    aliases: Mapping[str, str] = field(default_factory=ALIASES.copy)
    strict: bool = False
    before_table: ProgressCallback | None = None

    def run(self, steps: Sequence[str] = ()) -> dict:
        """Run the given steps in order (all three by default) and return their counts."""
        report = {}
        for step in plan_steps(steps):
            report |= getattr(self, step)()
        return report

    def extract(self) -> dict:
        if self.pages is None:
            raise MissingInputError("The extract step needs feed pages")
        return extract(self.pages, f"{self.root}/raw", self.strict)

    def transform(self) -> dict:
        raw = self.raw or read_landed(self.spark, f"{self.root}/raw")
        return transform(replace(raw, aliases=self.aliases), f"{self.root}/clean")

    def load(self) -> dict:
        clean_df = (
            read_clean(self.spark, f"{self.root}/clean")
            if self.clean is None
            else self.clean
        )
        return load(clean_df, f"{self.root}/warehouse", self.strict, self.before_table)

    def warehouse(self) -> Warehouse:
        return WarehouseStore(self.spark, f"{self.root}/warehouse").read()


def etl_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract, transform and load `feed_pages`, and return the wide view of the new warehouse."""
    pages_df = read_for_parsing(spark, data_dir, "feed_pages")
    pipeline = EtlPipeline(
        spark, output or new_scratch_path(spark, "etl"), pages=pages_df, strict=strict
    )
    pipeline.run()
    return wide_rows(pipeline.warehouse()).select(*WIDE_COLUMNS)


class _SimulatedFailure(Exception):
    """Raised to abort the first load attempt when simulating failure recovery."""


def _fail_before_facts(table: str) -> None:
    if table == "compensation":
        raise _SimulatedFailure


def etl_restart_from_landed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: transform the raw data, abort the load after writing dimensions, then retry it.

    Returns the final warehouse totals by year and department, which match those of an uninterrupted run.
    """
    root = output or new_scratch_path(spark, "restart")
    EtlPipeline(spark, root, raw=read_raw_tables(spark, data_dir)).run(["transform"])
    with suppress(_SimulatedFailure):
        EtlPipeline(spark, root, before_table=_fail_before_facts).run(["load"])
    restarted = EtlPipeline(spark, root)
    restarted.run(["load"])
    totals = [
        money_sum(amount).alias(amount)
        for amount in ("total_cash", "total_benefits", "total_comp")
    ]
    wide_df = wide_rows(restarted.warehouse())
    return wide_df.groupBy("fiscal_year", "department").agg(
        count("*").alias("fact_count"), *totals
    )
