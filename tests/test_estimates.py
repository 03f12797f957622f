"""Test that sketch and sample estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.support import connect_duckdb, create_df, collect_sorted_rows
from wagemill.equivalent_sql import equivalent_sql
from wagemill.plans.analysis.estimates import (
    approx_box_quartiles,
    approx_p99_threshold,
    department_sample,
    estimate_thresholds,
    stratified_sample,
)
from wagemill.plans.quality.raw_records import (
    approx_distinct_employees,
    approx_heavy_keys,
    find_heavy_hitters,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def selected(data_dir):
    return connect_duckdb(data_dir).sql(equivalent_sql("rows_in_range")).df()


def group_by_year_option(pdf) -> dict:
    year_groups = {str(year): group for year, group in pdf.groupby("fiscal_year")}
    return year_groups | {"All Years": pdf} if year_groups else {}


def assert_rank_within(
    values, estimate: float, quantile: float, rank_error: float
) -> None:
    assert min(values) <= estimate <= max(values)
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_thresholds_are_within_rank_error(spark, data_dir, selected):
    actual = approx_p99_threshold(spark, data_dir).collect()
    expected = group_by_year_option(selected)
    assert sorted(row[:2] for row in actual) == sorted(
        (year_option, len(group)) for year_option, group in expected.items()
    )
    for year_option, _, threshold in actual:
        assert_rank_within(expected[year_option].total_comp, threshold, 0.99, 0.001)


def test_approx_thresholds_are_within_rank_error_after_merging_sketches(spark):
    df = spark.range(0, 500_000, numPartitions=16).selectExpr(
        "2021 AS fiscal_year", "id AS total_comp"
    )
    for row in estimate_thresholds(df).collect():
        assert_rank_within(np.arange(500_000), row.threshold, 0.99, 0.001)


def test_approx_quartiles_are_within_rank_error(spark, data_dir, selected):
    actual = approx_box_quartiles(spark, data_dir).collect()
    groups = dict(iter(selected.groupby(["fiscal_year", "department"]).total_comp))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for year, department, count, minimum, *quartiles, maximum in actual:
        values = groups[year, department]
        assert (count, float(minimum), float(maximum)) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_rank_within(values, estimate, quantile, 0.01)


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'withheld' WHEN id % 250 = 1 THEN 'rarer' ELSE STRING(id) END AS name"
    df = spark.range(200_000).selectExpr(
        name_expr, "STRING(id) AS department", "STRING(id) AS job_title"
    )
    assert collect_sorted_rows(find_heavy_hitters(df)) == [
        ("name", "Withheld", pytest.approx(2000, abs=200))
    ]


def test_department_samples_are_representative(spark, data_dir, selected):
    sample = department_sample(spark, data_dir).toPandas().astype({"total_comp": float})
    assert len(
        sample.merge(
            selected, on=["fact_id", "department", "fiscal_year", "total_comp"]
        )
    ) == len(sample)
    assert sample.fact_id.is_unique
    for department, population in selected.groupby("department"):
        stratum_sample = sample[sample.department == department]
        assert len(stratum_sample) == min(200, len(population))
        assert np.allclose(stratum_sample.weight, len(population) / len(stratum_sample))
        tolerance = 5 * population.total_comp.std(ddof=0) / np.sqrt(len(stratum_sample))
        assert stratum_sample.total_comp.mean() == pytest.approx(
            population.total_comp.mean(), abs=tolerance + 1e-6
        )


def test_stratified_sample_is_deterministic_per_seed_and_unbiased(spark):
    df = create_df(
        spark,
        "fact_id bigint, department string",
        [(fact_id, "Fire") for fact_id in range(20_000)],
    )
    baseline = collect_sorted_rows(stratified_sample(df, size=2000, seed=1))
    assert (
        collect_sorted_rows(stratified_sample(df.repartition(13), size=2000, seed=1))
        == baseline
    )
    assert (
        len(
            set(collect_sorted_rows(stratified_sample(df, size=2000, seed=2)))
            & set(baseline)
        )
        < 300
    )
    assert all(
        400 < count < 600
        for count in Counter(fact_id // 5000 for fact_id, _, _ in baseline).values()
    )
    assert {
        weight for _, _, weight in collect_sorted_rows(stratified_sample(df, size=10))
    } == {2000}
