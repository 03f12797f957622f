"""Test the transform and load steps against hand-computed results. All personal data is synthetic."""

from pathlib import Path

import pytest

from tests.support import create_df, read_rows, collect_sorted_rows, write_table
from wagemill.errors import (
    ConcurrentWriteError,
    ConstraintError,
    MissingInputError,
    UnloadableRowsError,
)
from wagemill.operators.wide import wide_rows
from wagemill.plans.etl.incremental import (
    dim_insert_missing,
    publish_staged_rows,
    reload_year,
)
from wagemill.plans.etl.run import EtlPipeline
from wagemill.plans.quality.warehouse import check_foreign_keys, check_keys_and_nulls
from wagemill.schema import Warehouse
from wagemill.sources.tables import read_table, read_warehouse
from wagemill.sources.warehouse_store import WarehouseStore

YEARLY_FILES = {
    2021: [
        "Name,Department,Job Title (as of 12/31/21),Total Cash Compensation,Base Pay,Overtime,"
        "Sick and Vacation Payouts,Other Cash Compensation,Defined Contribution Plan Contributions - City Paid,"
        "Medical Dental Vision,Retirement Contributions (Normal Cost) - City Paid,"
        '"Long Term Disability, Life, Medicare",Misc Employment Related Costs,fiscal_year',
        '" O\'BRIEN,MARY-ANN ",POLICE,OFFICER II,"$120,000.00","100,000.00","20,000.00",,,1000,10000,5000,500,,2021',
        '"o\'brien,mary-ann",police ,officer ii,120000,100000,20000,0,0,1000,10000,5000,500,0,2021',
        '"DOE,JO",FIRE,CAPTAIN,90000,90000,-,,(250.00),0,8000,4000,400,100,2021',
        '"DOE,JO",FIRE,CAPTAIN,50000,50000,0,0,0,0,0,0,0,0,2021',
        '"ROE,SAM",N/A,CLERK,-100.005,0,0,0,-100.005,0,0,0,0,0,2021',
        '"POE,AL",FIRE,CHIEF,500000,500000,0,0,0,0,0,0,0,0,2021',
    ],
    2022: [
        "Department,Name,Job Title (as of 12/31/22),Base Pay,Total Cash Compensation,Medical Dental Vision,fiscal_year",
        'POLICE,"O\'BRIEN,MARY-ANN",SERGEANT,130000,130000,11000,2022',
        'FIRE,"DOE,JO",CAPTAIN,95000,95000,8500,2022',
        'FIRE,"POE,AL",CHIEF,500000,500000,0.01,2022',
    ],
}
# Name, department, title and year in first-seen order, followed by the total with and without the benefit aliases.
EXPECTED_FACTS = [
    ("O'Brien,Mary-Ann", "Police", "Officer Ii", 2021, 136_500, 130_500),
    ("Doe,Jo", "Fire", "Captain", 2021, 102_500, 98_500),
    ("Roe,Sam", "", "Clerk", 2021, -100.01, -100.01),
    ("Poe,Al", "Fire", "Chief", 2021, 500_000, 500_000),
    ("O'Brien,Mary-Ann", "Police", "Sergeant", 2022, 141_000, 141_000),
    ("Doe,Jo", "Fire", "Captain", 2022, 103_500, 103_500),
    ("Poe,Al", "Fire", "Chief", 2022, 500_000.01, 500_000.01),
]
CLEAN_ROW_SCHEMA = "src_row bigint, name string, department string, job_title string, fiscalyear string, base_pay string"


@pytest.fixture
def store(spark, tiny_dir, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "warehouse"))
    store.replace(read_warehouse(spark, tiny_dir))
    return store


def collect_warehouse_tables(spark, root) -> list:
    return [
        collect_sorted_rows(table) for table in WarehouseStore(spark, str(root)).read()
    ]


def collect_ordered_facts(pipeline: EtlPipeline) -> list[tuple]:
    columns = (
        "fact_id",
        "name",
        "department",
        "job_title",
        "fiscal_year",
        "total_comp",
    )
    return [
        row[1:]
        for row in collect_sorted_rows(wide_rows(pipeline.warehouse()), *columns)
    ]


def test_steps_raise_on_missing_or_incomplete_input(spark, tmp_path):
    (tmp_path / "clean" / "run-stopped").mkdir(parents=True)
    for step, message in {
        "extract": "needs feed pages",
        "transform": "is missing",
        "load": "is unfinished",
    }.items():
        with pytest.raises(MissingInputError, match=message):
            EtlPipeline(spark, str(tmp_path)).run([step])


def test_stale_writer_raises_concurrent_write_error(spark, store):
    stale_store = WarehouseStore(spark, store.releases.root)
    store.append(Warehouse(fiscal_years=create_df(spark, "fiscal_years", [(2030,)])))
    with pytest.raises(ConcurrentWriteError):
        stale_store.append(
            Warehouse(fiscal_years=create_df(spark, "fiscal_years", [(2031,)]))
        )


@pytest.mark.parametrize("check", [check_foreign_keys, check_keys_and_nulls])
def test_strict_check_raises_only_on_constraint_violation(
    spark, awkward_dir, empty_dir, check
):
    check(spark, empty_dir, strict=True)
    with pytest.raises(ConstraintError):
        check(spark, awkward_dir, strict=True)


def test_strict_reload_validates_only_target_year_and_unparseable_years(spark, store):
    rows = [(1, "Al", "Zoo", "Vet", "2024", "5"), (2, "Bo", "Zoo", "Vet", "2021", "$5")]
    reload_year(create_df(spark, CLEAN_ROW_SCHEMA, rows), store, 2024, strict=True)
    assert collect_sorted_rows(
        wide_rows(store.read()).filter("fiscal_year = 2024"), "name"
    ) == [("Al",)]
    with pytest.raises(UnloadableRowsError, match="1 rows"):
        reload_year(
            create_df(
                spark, CLEAN_ROW_SCHEMA, [*rows, (3, "Cy", "Zoo", "Vet", "soon", "5")]
            ),
            store,
            2024,
            strict=True,
        )


def test_dim_insert_missing_is_idempotent(spark, tiny_dir, tmp_path):
    first_run_df = dim_insert_missing(spark, tiny_dir, str(tmp_path))
    write_table(
        tmp_path / "load_rows.parquet", "load_rows", read_rows(tiny_dir, "load_rows")
    )
    second_run_df = dim_insert_missing(spark, str(tmp_path))
    assert not first_run_df.filter("stored_id IS NULL").isEmpty()
    assert collect_sorted_rows(
        second_run_df, "dimension", "member", "stored_id"
    ) == collect_sorted_rows(first_run_df, "dimension", "member", "member_id")
