"""Column names, types and table schemas shared by every layer."""

from typing import NamedTuple

from pyspark.sql import DataFrame

# An employee is one person in one job, and has at most one fact per fiscal year.
EMPLOYEE_KEY = ("name", "department", "job_title")
FACT_KEY = (*EMPLOYEE_KEY, "fiscal_year")

CASH_PARTS = (
    "base_pay",
    "overtime",
    "sick_and_vacation_payouts",
    "other_cash_compensation",
)
TOTAL_CASH = "total_cash_compensation"

# Maps each benefit column's name in clean records to its name in the fact table.
BENEFIT_COLUMN_MAP = {
    "defined_contribution_city_paid": "defined_contribution_plan_contributions",
    "medical_dental_vision": "medical_dental_vision",
    "retirement_contributions_city_paid": "retirement_contributions_normal_cost",
    "long_term_disability_life_medicare": "long_term_disability_life_medicare",
    "misc_employment_related_costs": "misc_employment_related_costs",
}
FACT_BENEFITS = tuple(BENEFIT_COLUMN_MAP.values())
CLEAN_AMOUNTS = (*CASH_PARTS, TOTAL_CASH, *BENEFIT_COLUMN_MAP)
FACT_AMOUNTS = (*CASH_PARTS, TOTAL_CASH, *FACT_BENEFITS)
CLEAN_COLUMNS = ("fiscal_year", *EMPLOYEE_KEY, *CLEAN_AMOUNTS)
# The column where a reader stores malformed lines that it could not parse.
CORRUPT_RECORD = "_corrupt_record"

CLEAN_MONEY_TYPE = "decimal(38,2)"
STORED_MONEY_TYPE = "decimal(12,2)"
ROW_TOTAL_TYPE = "decimal(17,2)"
GROUP_TOTAL_TYPE = "decimal(38,2)"


def _columns_ddl(columns: tuple[str, ...], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


_EMPLOYEES_DDL = "id bigint, name string, department_id bigint, job_title_id bigint"
_FACTS_DDL = f"id bigint, employee_id bigint, fiscal_year int, {_columns_ddl(FACT_AMOUNTS, STORED_MONEY_TYPE)}"
_TEXT_RECORD_DDL = _columns_ddl((*EMPLOYEE_KEY, *CLEAN_AMOUNTS), "string")

# `src_row` is unique and increases in source order, since DataFrames do not preserve row order.
TABLE_SCHEMAS = {
    "feed_pages": (
        "page_id bigint, fiscal_year int, resource_id bigint, page_skip bigint, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "raw_files": "file_name string, fiscal_year int, header_line string",
    "raw_lines": "src_row bigint, fiscal_year int, csv_line string",
    "raw_pay": f"src_row bigint, fiscal_year int, received_at timestamp, {_TEXT_RECORD_DDL}, notes string",
    "load_rows": f"src_row bigint, file_id bigint, {_TEXT_RECORD_DDL}, fiscal_year string, fiscalyear string",
    "departments": "id bigint, name string",
    "job_titles": "id bigint, title string",
    "fiscal_years": "year bigint",
    "employees": _EMPLOYEES_DDL,
    "compensation": _FACTS_DDL,
    "staged_employees": _EMPLOYEES_DDL,
    "staged_compensation": _FACTS_DDL,
}


class Warehouse(NamedTuple):
    """The five warehouse tables in foreign key dependency order, or the subset that a job needs."""

    departments: DataFrame | None = None
    job_titles: DataFrame | None = None
    fiscal_years: DataFrame | None = None
    employees: DataFrame | None = None
    compensation: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: df for name, df in self._asdict().items() if df is not None}

    def plus(self, other: "Warehouse") -> "Warehouse":
        """Union each table with its counterpart in `other`, without deduplicating."""
        return self._replace(
            **{
                name: getattr(self, name).unionByName(df)
                for name, df in other.tables().items()
            }
        )


LOOKUP_TABLES = ("departments", "job_titles", "fiscal_years")
EMPLOYEE_TABLES = ("departments", "job_titles", "employees")
WIDE_TABLES = (*EMPLOYEE_TABLES, "compensation")


class ForeignKey(NamedTuple):
    name: str
    table: str
    column: str
    parent: str


PRIMARY_KEYS = {
    "departments": "id",
    "job_titles": "id",
    "fiscal_years": "year",
    "employees": "id",
    "compensation": "id",
}
UNIQUE_KEYS = {
    "departments": ("name",),
    "job_titles": ("title",),
    "compensation": ("employee_id", "fiscal_year"),
}
FOREIGN_KEYS = (
    ForeignKey("employee_department", "employees", "department_id", "departments"),
    ForeignKey("employee_job_title", "employees", "job_title_id", "job_titles"),
    ForeignKey("fact_employee", "compensation", "employee_id", "employees"),
    ForeignKey("fact_year", "compensation", "fiscal_year", "fiscal_years"),
)


def required_columns(df: DataFrame) -> list[str]:
    """Return the non-nullable columns of a warehouse table: all except the amounts."""
    return [column for column in df.columns if column not in FACT_AMOUNTS]
