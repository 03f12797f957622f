"""Data quality checks for the warehouse and its incoming rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, min_by, struct

from wagemill.errors import ConstraintError
from wagemill.functions.money import sum_row_amounts, or_zero, total_comp
from wagemill.operators.constraints import broken_rules, foreign_key_report, key_report
from wagemill.operators.dimensions import first_facts, stored_employees
from wagemill.operators.frames import checkpoint
from wagemill.schema import (
    CASH_PARTS,
    EMPLOYEE_KEY,
    FACT_AMOUNTS,
    FACT_KEY,
    GROUP_TOTAL_TYPE,
    LOOKUP_TABLES,
    ROW_TOTAL_TYPE,
    TOTAL_CASH,
    WIDE_TABLES,
    Warehouse,
)
from wagemill.sources.tables import (
    read_facts,
    read_loadable,
    read_staged,
    read_warehouse,
)

log = logging.getLogger(__name__)


def summarize_discarded_duplicates(df: DataFrame) -> DataFrame:
    """Summarize the rows and compensation dropped by keep-first deduplication, per employee and year.

    Rows are first counted per distinct set of amounts. The set with the lowest `src_row` gives the number
    of rows identical to the retained one, which avoids a self-join on a potentially skewed key.
    """
    versions_df = df.groupBy(*FACT_KEY, *FACT_AMOUNTS).agg(
        F.min("src_row").alias("src_row"),
        count("*").alias("copies"),
        total_comp().alias("comp"),
    )
    kept_comp = min_by("comp", "src_row")
    summary_df = versions_df.groupBy(*FACT_KEY).agg(
        F.min("src_row").alias("kept_src_row"),
        (F.sum("copies") - 1).alias("dropped_rows"),
        (F.sum("copies") - min_by("copies", "src_row")).alias("differing_rows"),
        kept_comp.alias("kept_comp"),
        (F.sum(col("comp") * col("copies")) - kept_comp)
        .cast(GROUP_TOTAL_TYPE)
        .alias("dropped_comp"),
    )
    return summary_df.filter(col("dropped_rows") > 0)


def find_restatements(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one row per amount that differs between incoming and stored facts. Null and 0 count as different."""
    incoming_df = first_facts(df).join(stored_employees(warehouse), list(EMPLOYEE_KEY))
    matched_df = incoming_df.alias("incoming").join(
        warehouse.compensation.alias("stored"), ["employee_id", "fiscal_year"]
    )
    amount_structs = (
        struct(
            lit(amount).alias("amount_name"),
            "src_row",
            col(f"stored.{amount}").alias("stored_amount"),
            col(f"incoming.{amount}").alias("incoming_amount"),
        )
        for amount in FACT_AMOUNTS
    )
    return (
        matched_df.select(col("id").alias("fact_id"), inline(array(*amount_structs)))
        .filter(~col("stored_amount").eqNullSafe(col("incoming_amount")))
        .withColumn(
            "difference",
            (or_zero("incoming_amount") - or_zero("stored_amount")).cast(
                ROW_TOTAL_TYPE
            ),
        )
    )


def find_cash_mismatches(facts_df: DataFrame) -> DataFrame:
    """Return the facts whose reported total cash differs from the sum of its four components."""
    reported = sum_row_amounts([TOTAL_CASH])
    computed = sum_row_amounts(CASH_PARTS)
    return facts_df.filter(reported != computed).select(
        col("id").alias("fact_id"),
        "employee_id",
        "fiscal_year",
        reported.alias("reported_cash"),
        computed.alias("computed_cash"),
        (reported - computed).cast(ROW_TOTAL_TYPE).alias("difference"),
    )


def _with_outcome(report_df: DataFrame, strict: bool) -> DataFrame:
    report_df = checkpoint(report_df)
    if not (violations := broken_rules(report_df)):
        log.info("The staged rows pass")
    elif strict:
        raise ConstraintError("; ".join(violations))
    else:
        log.warning("The staged rows fail: %s", "; ".join(violations))
    return report_df


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the staged rows that would violate each foreign key. If `strict`, raise on any violation."""
    stored = read_warehouse(spark, data_dir, [*LOOKUP_TABLES, "employees"])
    staged = read_staged(spark, data_dir)
    return _with_outcome(
        foreign_key_report(staged, stored.plus(Warehouse(employees=staged.employees))),
        strict,
    )


def check_keys_and_nulls(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report key and not-null violations across stored and staged rows. If `strict`, raise on any violation."""
    combined = read_warehouse(spark, data_dir).plus(read_staged(spark, data_dir))
    return _with_outcome(key_report(combined), strict)


def first_wins_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and pay lost by deduplicating `load_rows` on employee and year, e.g. for same-name employees."""
    return summarize_discarded_duplicates(read_loadable(spark, data_dir))


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changed amounts in `load_rows` that a merge would ignore because the fact already exists."""
    return find_restatements(
        read_loadable(spark, data_dir), read_warehouse(spark, data_dir, WIDE_TABLES)
    )


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored facts whose total cash does not reconcile, with the difference for each."""
    return find_cash_mismatches(read_facts(spark, data_dir))
