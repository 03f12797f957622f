"""Incremental warehouse loads: insert-only merges, fiscal year reloads, and publishing of staged rows.

The job entry points write to a copy of the warehouse and never modify `data_dir`.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from wagemill.functions.money import money_sum
from wagemill.operators.constraints import enforce_keys, screen
from wagemill.operators.dimensions import (
    FreeIds,
    additions,
    first_facts,
    missing_members,
    resolve_keys,
)
from wagemill.operators.frames import checkpoint, checkpoint_and_measure, union_all
from wagemill.operators.validation import parse_fiscal_year
from wagemill.operators.wide import wide_rows
from wagemill.plans.etl.load import admit
from wagemill.schema import (
    EMPLOYEE_KEY,
    EMPLOYEE_TABLES,
    FACT_KEY,
    LOOKUP_TABLES,
    PRIMARY_KEYS,
    Warehouse,
)
from wagemill.session import run_concurrently, new_scratch_path
from wagemill.sources.tables import (
    read_for_parsing,
    read_loadable,
    read_staged,
    read_table,
    read_warehouse,
)
from wagemill.sources.warehouse_store import WarehouseStore

log = logging.getLogger(__name__)


def merge_into_warehouse(
    clean_df: DataFrame, store: WarehouseStore, strict: bool = False
) -> FreeIds:
    """Insert the dimension members and facts missing from the warehouse. The merge is idempotent.

    Surrogate keys are derived from `src_row`. If duplicate values cause a key collision, nothing is published.
    """
    valid_df, report = admit(clean_df, store, strict)
    inserts, free_ids = additions(store.read(), first_facts(valid_df))
    store.append(inserts, audit=enforce_keys)
    log.info("Merged into %s: %s", store.releases.root, report)
    return free_ids


def reload_year(
    clean_df: DataFrame, store: WarehouseStore, year: int, strict: bool = False
) -> None:
    """Overwrite one fiscal year's facts with that year's clean rows, without rewriting other years' files.

    Rows from other years are ignored, even if invalid. Rows with an unparseable year are rejected.
    """
    valid_df, report = admit(
        clean_df.filter(coalesce(parse_fiscal_year(clean_df), lit(year)) == year),
        store,
        strict,
    )
    existing = store.read()
    retained = existing._replace(
        compensation=existing.compensation.filter(col("fiscal_year") != year)
    )
    inserts, _ = additions(retained, first_facts(valid_df))
    store.append(inserts, replacing_year=year, audit=enforce_keys)
    log.info("Reloaded %d in %s: %s", year, store.releases.root, report)


def publish_staged(staged: Warehouse, store: WarehouseStore) -> DataFrame:
    """Append staged rows that satisfy all constraints, quarantine the rest, and return all validation outcomes.

    Parent tables are validated first, so a fact can reference an employee accepted in the same run.
    """
    existing = store.read()
    is_accepted = col("outcome") == "accepted"
    quarantine_path = store.releases.path(f"quarantine/{store.releases.new_folder()}")
    accepted, outcomes = {}, []
    for table, staged_df in staged.tables().items():
        validated_df = checkpoint(
            screen(table, staged_df, existing.plus(Warehouse(**accepted)))
        )
        validated_df.filter(~is_accepted).write.parquet(f"{quarantine_path}/{table}")
        accepted[table] = validated_df.filter(is_accepted).select(*staged_df.columns)
        outcomes.append(
            validated_df.selectExpr(
                f"'{table}' AS table_name", "id AS staged_id", "copies", "outcome"
            )
        )
    store.append(Warehouse(**accepted))
    log.info(
        "Published staged rows to %s; the refused ones are in %s",
        store.releases.root,
        quarantine_path,
    )
    return union_all(outcomes)


def _copy_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> WarehouseStore:
    store = WarehouseStore(spark, output or new_scratch_path(spark, "warehouse"))
    store.replace(read_warehouse(spark, data_dir))
    return store


def load_append_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge `load_rows` into the warehouse and return every resulting fact with its origin."""
    store = _copy_warehouse(spark, data_dir, output)
    free_ids = merge_into_warehouse(
        read_for_parsing(spark, data_dir, "load_rows"), store, strict
    )
    is_added = free_ids.is_new("compensation", "fact_id")
    return wide_rows(store.read()).select(
        when(is_added, "added").otherwise("stored").alias("origin"),
        when(is_added, free_ids.source_row("compensation", "fact_id"))
        .otherwise(col("fact_id"))
        .alias("origin_id"),
        when(~free_ids.is_new("employees", "employee_id"), col("employee_id")).alias(
            "stored_employee_id"
        ),
        *FACT_KEY,
        "total_comp",
    )


def reload_fiscal_year(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload one fiscal year's facts from `load_rows` and return warehouse totals by year and department."""
    store = _copy_warehouse(spark, data_dir, output)
    reload_year(read_for_parsing(spark, data_dir, "load_rows"), store, year, strict)
    return (
        wide_rows(store.read())
        .groupBy("fiscal_year", "department")
        .agg(
            count("*").alias("fact_count"), money_sum("total_comp").alias("total_comp")
        )
    )


def publish_staged_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and publish `staged_employees` and `staged_compensation`, returning one outcome per distinct row."""
    return publish_staged(
        read_staged(spark, data_dir), _copy_warehouse(spark, data_dir, output)
    )


def resolve_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the department, job title and employee IDs for each row of `load_rows`. Unmatched IDs are null."""
    source_df = read_table(spark, data_dir, "load_rows").select(
        "src_row", *EMPLOYEE_KEY
    )
    resolved_df = resolve_keys(
        source_df, read_warehouse(spark, data_dir, EMPLOYEE_TABLES)
    )
    return resolved_df.select("src_row", "department_id", "job_title_id", "employee_id")


def dim_insert_missing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three lookup dimensions with new members from `load_rows` added, and return all their members."""
    output = output or new_scratch_path(spark, "dimensions")
    warehouse = read_warehouse(spark, data_dir, LOOKUP_TABLES)
    job_groups = read_loadable(spark, data_dir).groupBy(
        "department", "job_title", "fiscal_year"
    )
    min_src_row = F.min("src_row").alias("src_row")
    members_df, metrics = checkpoint_and_measure(
        job_groups.agg(min_src_row), min_src_row
    )
    extended = warehouse.plus(
        missing_members(
            warehouse, members_df, FreeIds.above(warehouse, metrics["src_row"])
        )
    )

    def write_dimension(table: str) -> DataFrame:
        existing_df = warehouse.tables()[table]
        key = PRIMARY_KEYS[table]
        extended.tables()[table].write.parquet(f"{output}/{table}.parquet")
        written_df = read_table(spark, output, table)
        return written_df.join(
            existing_df.select(key, col(key).alias("stored_id")), key, "left"
        ).select(
            lit(table).alias("dimension"),
            col(written_df.columns[-1]).cast("string").alias("member"),
            "stored_id",
            col(key).alias("member_id"),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(write_dimension, table) for table in LOOKUP_TABLES)
        )
    )
