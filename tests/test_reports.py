"""Test report edge cases and output files. All people are synthetic."""

import json

import pytest

from tests.support import write_payroll_warehouse, collect_sorted_rows, write_table
from wagemill.operators.wide import ReportFilter
from wagemill.plans.analysis.distribution import fence_trimming
from wagemill.sources.tables import read_default_filter, read_wide

RECORD_HEADINGS = [
    "Name",
    "Department",
    "Job Title",
    "Base Pay",
    "Overtime",
    "Total Compensation",
]


def make_pay_records(totals, **attributes) -> list[dict]:
    return [{"total_cash_compensation": total} | attributes for total in totals]


def test_outlier_trimming_iterates_until_convergence(spark, tmp_path):
    data_dir = write_payroll_warehouse(
        tmp_path,
        make_pay_records([*range(1, 8), 14, 100])
        + make_pay_records([5], department="Zoo"),
    )
    assert collect_sorted_rows(fence_trimming(spark, data_dir)) == [
        ("Fire", 2, 7, 2, 1, 7, 4),
        ("Zoo", 0, 1, 0, 5, 5, 5),
    ]


def test_report_filters_can_be_disabled(spark, tmp_path):
    wide_df = read_wide(
        spark,
        write_payroll_warehouse(
            tmp_path, make_pay_records([-1, 0, 500_000, 500_000.01])
        ),
    )
    assert ReportFilter().of(wide_df).count() == 2
    assert (
        ReportFilter(departments=[], min_comp=None, max_comp=None).of(wide_df).count()
        == 4
    )
    assert ReportFilter(departments=["fire"]).of(wide_df).count() == 0


def test_default_filter_skips_all_departments_without_facts(spark, tmp_path):
    data_dir = write_payroll_warehouse(
        tmp_path, [{"department": name} for name in "VWXYZ"]
    )
    departments_without_facts = [(100 + i, f"Idle {i}") for i in range(20)]
    write_table(
        tmp_path / "departments.parquet",
        "departments",
        [*enumerate("VWXYZ", 1), *departments_without_facts],
    )
    assert read_default_filter(spark, data_dir).departments == tuple("VWXY")
