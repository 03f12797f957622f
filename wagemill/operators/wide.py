"""The denormalized (wide) view that every report is built on, and its report filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wagemill.functions.money import or_zero, total_benefits, total_comp
from wagemill.operators.frames import broadcast_if_stored_small
from wagemill.schema import CASH_PARTS, FACT_AMOUNTS, FACT_KEY, TOTAL_CASH, Warehouse

WIDE_CASH = ("base_pay", "overtime", "sick_vacation", "other_cash", "total_cash")
WIDE_AMOUNTS = (*WIDE_CASH, "total_benefits", "total_comp")
WIDE_COLUMNS = (*FACT_KEY, *WIDE_AMOUNTS)

# The range filter's bounds and step in dollars, and the number of departments selected by default.
RANGE_LOW = 0
RANGE_HIGH = 500_000
RANGE_STEP = 10_000
DEFAULT_DEPARTMENT_COUNT = 4


def join_job_dimensions(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the names for `department_id` and `job_title_id`, dropping rows with unmatched ids.

    A shuffle on department would be heavily skewed, so both dimension tables are broadcast when small enough.
    """
    departments, titles = map(
        broadcast_if_stored_small, (warehouse.departments, warehouse.job_titles)
    )
    with_department = df.join(
        departments.selectExpr("id AS department_id", "name AS department"),
        "department_id",
    )
    return with_department.join(
        titles.selectExpr("id AS job_title_id", "title AS job_title"), "job_title_id"
    )


def denormalize_facts(
    warehouse: Warehouse, amounts: Sequence[Column | str] = FACT_AMOUNTS
) -> DataFrame:
    """Inner-join facts to the employee, department and job title dimensions, selecting the given amounts.

    The employee table grows with the fact table, so that join is a report's only large shuffle. Amounts are computed
    before it and job dimensions joined after it, so a report on a total shuffles only the total, not its components.
    """
    facts = warehouse.compensation.select(
        col("id").alias("fact_id"), "employee_id", "fiscal_year", *amounts
    )
    employees = warehouse.employees.withColumnRenamed("id", "employee_id")
    joined = join_job_dimensions(facts.join(employees, "employee_id"), warehouse)
    return joined.select(
        *dict.fromkeys(("fact_id", "employee_id", *FACT_KEY, *facts.columns))
    )


def wide_amount_columns() -> list[Column]:
    """Return the five cash columns aliased to their report names, plus the two totals, treating null as 0."""
    cash_cols = [
        or_zero(amount).alias(name)
        for amount, name in zip((*CASH_PARTS, TOTAL_CASH), WIDE_CASH)
    ]
    return [
        *cash_cols,
        total_benefits().alias("total_benefits"),
        total_comp().alias("total_comp"),
    ]


def wide_rows(warehouse: Warehouse, departments: Sequence[str] = ()) -> DataFrame:
    """Return `fact_id`, `employee_id` and the `WIDE_COLUMNS`, all non-null, optionally filtered by department.

    A filter on department name would only apply after the large join. The department ids are therefore collected
    first and pushed down to the employee scan, so Spark's runtime filters or a broadcast join can prune the facts too.
    """
    if not departments:
        return denormalize_facts(warehouse, wide_amount_columns())
    selected = warehouse.departments.filter(col("name").isin(*departments))
    employees = warehouse.employees.filter(
        col("department_id").isin([row.id for row in selected.collect()])
    )
    return wide_rows(warehouse._replace(departments=selected, employees=employees))


@dataclass(frozen=True)
class ReportFilter:
    """Report filter settings. A year or bound of `None`, or empty `departments`, disables that filter.

    The default range excludes negative totals and the very highest earners.
    """

    year: int | None = None
    departments: Sequence[str] = ()
    min_comp: int | Decimal | None = RANGE_LOW
    max_comp: int | Decimal | None = RANGE_HIGH

    def matches(self) -> Column:
        condition = lit(True)
        if self.year is not None:
            condition &= col("fiscal_year") == self.year
        if self.departments:
            condition &= col("department").isin(*self.departments)
        if self.min_comp is not None:
            condition &= col("total_comp") >= self.min_comp
        if self.max_comp is not None:
            condition &= col("total_comp") <= self.max_comp
        return condition

    def of(self, wide_df: DataFrame) -> DataFrame:
        return wide_df.filter(self.matches())


FULL_RANGE_FILTER = ReportFilter()


def build_default_filter(df: DataFrame) -> ReportFilter:
    """Build the default filter: all years, the full range and the first few departments in `df` sorted by name."""
    first_departments = (
        df.select("department")
        .distinct()
        .orderBy("department")
        .take(DEFAULT_DEPARTMENT_COUNT)
    )
    return ReportFilter(departments=tuple(row.department for row in first_departments))


def year_choice() -> Column:
    """Return the year filter label for a rollup row, where a null year means all years."""
    return coalesce(col("fiscal_year").cast("string"), lit("All Years")).alias(
        "year_choice"
    )
