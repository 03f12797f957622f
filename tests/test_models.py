"""Test models against exact solutions, holdout years and known ground truth. All people are synthetic."""

import json
import math
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, expr

from tests.support import (
    assert_same_rows,
    read_csv_rows,
    connect_duckdb,
    create_df,
    write_payroll_warehouse,
    read_rows,
    collect_sorted_rows,
)
from wagemill.equivalent_sql import equivalent_sql
from wagemill.plans.models.base_pay import base_pay_model, score_latest_year
from wagemill.plans.models.effects import FACTORS, department_title_effects
from wagemill.plans.models.pay_mix import pay_mix_clusters
from wagemill.plans.models.persons import (
    _link_job_changes,
    person_resolution,
    resolve_persons,
)
from wagemill.sources.tables import read_wide


def read_wide_rows_as_pandas(data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(equivalent_sql("wide_rows")).df()


@pytest.fixture
def loosely_connected_dir(tmp_path):
    """Write a warehouse with a chain of large departments connected by single rows, plus one isolated department."""
    rng, records = Random(4), [
        {"department": "Island", "job_title": "Keeper", "fiscal_year": 1999}
    ]
    for i in range(40):
        job = {"department": f"Unit {i}", "job_title": f"Grade {i}"}
        records += [job | {"fiscal_year": rng.choice([2021, 2022])} for _ in range(500)]
        records.append(job | {"job_title": f"Grade {i + 1}"})
        records.append(job | {"job_title": f"Grade {rng.randrange(i, i + 3)}"})
    return write_payroll_warehouse(
        tmp_path,
        [
            record | {"total_cash_compensation": rng.randrange(1, 300_000)}
            for record in records
        ],
    )


@pytest.mark.parametrize(
    "tables", ["sample_dir", "tiny_dir", "awkward_dir", "loosely_connected_dir"]
)
def test_effects_match_exact_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    wide_pdf = (
        read_wide_rows_as_pandas(data_dir)
        .query("total_comp > 0")
        .assign(actual=lambda pdf: np.log(pdf.total_comp))
    )
    design_matrix = pd.get_dummies(wide_pdf[FACTORS].astype(str)).to_numpy(float)
    wide_pdf["fitted"] = (
        design_matrix @ np.linalg.lstsq(design_matrix, wide_pdf.actual, rcond=None)[0]
    )
    expected = wide_pdf.groupby(FACTORS).agg(
        rows=("actual", "size"), actual=("actual", "mean"), fitted=("fitted", "mean")
    )
    result = (
        department_title_effects(spark, data_dir)
        .toPandas()
        .set_index(FACTORS)
        .sort_index()
    )
    assert list(result.index) == list(expected.index) and list(
        result.row_count
    ) == list(expected.rows)
    assert np.allclose(result.actual_comp, np.exp(expected.actual), rtol=1e-9)
    assert np.allclose(result.expected_comp, np.exp(expected.fitted), rtol=1e-4)


def test_effects_predict_constant_when_pay_is_constant(spark, tmp_path):
    data_dir = write_payroll_warehouse(
        tmp_path, [{"total_cash_compensation": 1, "job_title": title} for title in "AB"]
    )
    assert (
        collect_sorted_rows(department_title_effects(spark, data_dir), "expected_comp")
        == [(pytest.approx(1),)] * 2
    )


def test_base_pay_model_beats_median_baseline_without_holdout_leakage(
    spark, sample_dir
):
    wide_df = read_wide(spark, sample_dir)
    paid_pdf = read_wide_rows_as_pandas(sample_dir).query("base_pay > 0")
    scored_df, metrics = score_latest_year(wide_df)
    result = scored_df.toPandas().astype({"base_pay": float})
    assert sorted(result.fact_id) == sorted(
        paid_pdf.query("fiscal_year == 2024").fact_id
    )
    assert (
        result.groupby(["department", "job_title"]).predicted_pay.nunique().max() == 1
    )

    model_mae = (result.base_pay - result.predicted_pay).abs().mean()
    baseline_mae = (
        (result.base_pay - paid_pdf.query("fiscal_year < 2024").base_pay.median())
        .abs()
        .mean()
    )
    assert model_mae <= 0.7 * baseline_mae
    assert metrics == pytest.approx(
        {"mean_absolute_error": model_mae, "baseline_error": baseline_mae}, rel=0.01
    )

    tripled_df, _ = score_latest_year(
        wide_df.withColumn("base_pay", expr("base_pay * IF(fiscal_year = 2024, 3, 1)"))
    )
    assert_same_rows(
        collect_sorted_rows(tripled_df, "fact_id", "predicted_pay"),
        collect_sorted_rows(scored_df, "fact_id", "predicted_pay"),
    )


def test_base_pay_model_requires_prior_year_and_handles_unseen_jobs(spark, tmp_path):
    unseen_job = {
        "department": "New",
        "job_title": "New",
        "fiscal_year": 2022,
        "base_pay": 9,
    }
    assert base_pay_model(
        spark, write_payroll_warehouse(tmp_path / "one", [unseen_job])
    ).isEmpty()
    predictions_df = base_pay_model(
        spark, write_payroll_warehouse(tmp_path / "two", [{"base_pay": 50}, unseen_job])
    )
    assert collect_sorted_rows(predictions_df, "predicted_pay") == [
        (pytest.approx(50),)
    ]


def test_pay_mixes_are_assigned_to_nearest_of_five_exported_centroids(
    spark, sample_dir, tmp_path
):
    result = (
        pay_mix_clusters(spark, sample_dir, str(tmp_path / "centres"))
        .toPandas()
        .sort_values("fact_id")
    )
    centroids = np.array(read_csv_rows(tmp_path / "centres")[1:], float)
    amounts = read_wide_rows_as_pandas(sample_dir).set_index("fact_id").sort_index()
    amounts = amounts[
        ["base_pay", "overtime", "sick_vacation", "other_cash", "total_benefits"]
    ]
    amounts = amounts[(amounts.min(axis=1) >= 0) & (amounts.sum(axis=1) > 0)]
    mixes = amounts.div(amounts.sum(axis=1), axis=0).to_numpy()
    distances = np.linalg.norm(mixes[:, None] - centroids[:, 2:], axis=2)

    assert list(result.fact_id) == list(amounts.index)
    assert list(result.cluster_no) == list(distances.argmin(axis=1))
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (
        len(centroids) == 5
        and centroids[:, 1].min() > 0
        and list(centroids[:, 1]) == list(np.bincount(result.cluster_no))
    )
    assert (result.distance**2).sum() <= 0.5 * ((mixes - mixes.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct_mixes, clusters", [(1, 1), (3, 3), (9, 5)])
def test_near_identical_mixes_produce_expected_cluster_count(
    spark, tmp_path, distinct_mixes, clusters
):
    records = [
        {"base_pay": 100_000 * scale, "overtime": (offset + 1) * scale}
        for offset in range(distinct_mixes)
        for scale in (1, 3)
    ]
    labels = [
        cluster
        for _, cluster, _ in collect_sorted_rows(
            pay_mix_clusters(spark, write_payroll_warehouse(tmp_path, records))
        )
    ]
    assert set(labels) == set(range(clusters)) and labels[::2] == labels[1::2]


def test_clustering_separates_five_similar_mixes(spark, tmp_path):
    rng = Random(3)
    records = [
        {"base_pay": 100_000, "overtime": 100 + 400 * (i % 5) + rng.randrange(40)}
        for i in range(5000)
    ]
    labels = [
        cluster
        for _, cluster, _ in collect_sorted_rows(
            pay_mix_clusters(spark, write_payroll_warehouse(tmp_path, records))
        )
    ]
    assert len(set(labels[:5])) == 5 and labels == labels[:5] * 1000


def make_raw_row(
    name, year, department="Fire", title="Clerk", pay=1000, pension=0.1
) -> dict:
    attributes = {
        "name": name,
        "department": department,
        "job_title": title,
        "fiscal_year": year,
    }
    return attributes | {
        "base_pay": str(pay),
        "retirement_contributions_city_paid": f"{pay * pension:.2f}",
    }


def get_resolved_and_true_groups(spark, people: list[list[dict]]) -> tuple[list, list]:
    """Return source row IDs grouped by resolved person and by ground-truth person."""
    indexed_records, true_groups = [], []
    for records in people:
        true_groups.append(
            list(range(len(indexed_records), len(indexed_records) + len(records)))
        )
        indexed_records += [
            record | {"src_row": row_id}
            for record, row_id in zip(records, true_groups[-1])
        ]
    persons_df = (
        resolve_persons(create_df(spark, "raw_pay", indexed_records))
        .groupBy("person_id")
        .agg(collect_list("src_row"))
    )
    return sorted(sorted(row_ids) for _, row_ids in persons_df.collect()), true_groups


def test_person_resolution_handles_each_matching_scenario(spark):
    people = [
        [
            make_raw_row("Doe,Jo", 2021),
            make_raw_row(" DOE,JO", 2021),
            make_raw_row("Doe,Jp", 2022),
            make_raw_row("Doe,Jo", 2023),
        ],
        [
            make_raw_row("Roe,Al", 2021),
            make_raw_row("Roe,Al", 2021, title="Chief"),
            make_raw_row("Roe,Al", 2022, "Zoo", "Vet"),
        ],
        [make_raw_row("Moe,Bea T", 2021), make_raw_row("Moe,Bea", 2022)],
        [
            make_raw_row("Peña,José A", 2021),
            make_raw_row("Pen\u0303a,Jose\u0301  A", 2022),
            make_raw_row("PENA,JOSE A", 2023),
        ],
        [make_raw_row("Poe,Cy", year, pension=0.1) for year in (2021, 2022)],
        [make_raw_row("Poe,Cy", year, pension=0.2) for year in (2021, 2022)],
        [make_raw_row("Zoe,Di", year) for year in (2021, 2022)],
        [make_raw_row("Zoe,Di", year, "Zoo", "Vet") for year in (2021, 2022)],
        [
            make_raw_row("Kim,Eve", 2021),
            make_raw_row("Kim,Eve", 2022, title="Chief", pension=0.11),
        ],
        [make_raw_row("Ito,Fay", 2021), make_raw_row("Ito,Fey", 2022, pension=0.11)],
        [make_raw_row("Fox,Gil", 2021, title="Chief", pay=250_000)],
        [make_raw_row("Fox,Gil", 2022, "Library", "Page", pay=9000)],
        [make_raw_row("Fox,Gil", 2024, "Zoo", "Vet", pay=250_000)],
        [
            make_raw_row("Orr,Hal", 2021),
            make_raw_row("Orr,Hal", 2022, title="Chief"),
            make_raw_row("Orr,Hak", 2023, title="Chief"),
        ],
        [
            make_raw_row("Orr,Hal", 2022, "Zoo", "Vet", 9000),
            make_raw_row("Orr,Hal", 2023, "Zoo", "Vet", 9000),
        ],
        [make_raw_row("Ng,Ida", 1957), make_raw_row("Ng,Ida", 2021)],
        [make_raw_row("Lee,Ann", 2021)],
        [make_raw_row("Lee,Anne", 2021)],
        [make_raw_row("Withheld", 2021), make_raw_row("WITHHELD", 2021)],
        [make_raw_row("Withheld", 2022)],
        [make_raw_row(None, 2021)],
        [make_raw_row("N/A", 2022)],
    ]
    resolved_groups, true_groups = get_resolved_and_true_groups(spark, people)
    assert resolved_groups == true_groups


def test_links_promotion_despite_same_name_records_with_intermediate_pay(spark):
    promoted_person = [
        make_raw_row("Doe,Jo", 2022, "Fire", "Captain", 80_000),
        make_raw_row("Doe,Jo", 2023, "Fire", "Chief", 120_000),
    ]
    same_name_people = [
        [
            make_raw_row(
                "Doe,Jo", year, "Fire", f"Grade {grade}", 90_000 + 5000 * grade
            )
            for year in (2020, 2021)
        ]
        for grade in range(5)
    ]
    resolved_groups, true_groups = get_resolved_and_true_groups(
        spark, [promoted_person, *same_name_people]
    )
    assert set(true_groups[0]) <= set(resolved_groups[0])


def reference_job_moves(jobs: list[tuple]) -> list[tuple[int, int]]:
    """Compute the expected job-change links by brute-force pairwise comparison."""
    matches_by_target = {}
    for source_id, names, *job, years, pay, _, (tier,) in jobs:
        candidates = []
        for target_id, new_names, *new_job, new_years, new_pay, (new_tier,), _ in jobs:
            year_gap = new_years[0] - years[-1]
            num_changes = sum(old != new for old, new in zip(job, new_job))
            tier_diff = 2 if None in (tier, new_tier) else abs(tier - new_tier)
            pay_ratio = max(pay, new_pay, 1) / max(min(pay, new_pay), 1)
            is_successor = 0 <= year_gap <= 2 and (years[0], years[-1], source_id) < (
                new_years[0],
                new_years[-1],
                target_id,
            )
            is_plausible = (
                num_changes + year_gap > 0
                and tier_diff <= 4
                and (num_changes < 2 or (year_gap < 2 and pay_ratio <= 4))
            )
            if is_successor and is_plausible and set(names) & set(new_names):
                candidates.append(
                    (
                        tier_diff / 2
                        + num_changes
                        + year_gap**2 / 2
                        + math.log(pay_ratio) / 4,
                        target_id,
                    )
                )
        if candidates:
            cost, target_id = min(candidates)
            matches_by_target.setdefault(target_id, []).append((cost, source_id))
    return sorted(
        (min(matches)[1], target_id) for target_id, matches in matches_by_target.items()
    )


@pytest.mark.parametrize(
    "titles, tiers", [(2, [20]), (6, [None, 20, 21]), (40, [None, *range(15, 30)])]
)
def test_job_change_links_match_brute_force_for_common_names(spark, titles, tiers):
    rng, jobs = Random(titles), []
    for stint_id in range(1200):
        names = rng.choice(
            [["doe"], ["doe"], ["doe", "roe"], ["roe"], [f"rare {rng.randrange(40)}"]]
        )
        job = f"Unit {rng.randrange(titles)}", f"Grade {rng.randrange(titles)}"
        first_year = rng.randrange(2019, 2025)
        years = list(range(first_year, first_year + rng.choice([1, 1, 2, 3])))
        pay = float(
            rng.choice(
                [rng.randrange(-1, 4) * 20_000, round(rng.lognormvariate(11, 1.5))]
            )
        )
        jobs.append(
            (
                stint_id,
                names,
                *job,
                years,
                pay,
                (rng.choice(tiers),),
                (rng.choice(tiers),),
            )
        )
    schema = """stint bigint, names array<string>, department string, job_title string, years array<int>, pay double,
        opening struct<tier: int>, closing struct<tier: int>"""
    assert collect_sorted_rows(
        _link_job_changes(spark.createDataFrame(jobs, schema))
    ) == reference_job_moves(jobs)


def test_person_resolution_precision_and_recall_on_noisy_data(spark):
    rng = Random(6)
    names = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(15_000)]
    people = []
    for _ in range(2000):
        name = rng.choice(names)
        pension = rng.choice([0.08, 0.14, 0.27])
        job = rng.choices("ABCDEF", k=2)
        first_year, last_year = sorted(rng.choices(range(2021, 2026), k=2))
        people.append([])
        for year in range(first_year, last_year + 1):
            if rng.random() < 0.15:
                job[rng.randrange(2)] = rng.choice("ABCDEF")
            typo_pos = rng.randrange(9) if rng.random() < 0.03 else 9
            observed_name = name[:typo_pos] + name[typo_pos + 1 :]
            people[-1].append(
                make_raw_row(
                    observed_name, year, *job, rng.randrange(10**4, 10**5), pension
                )
            )

    predicted_pairs, true_pairs = (
        {pair for row_ids in groups for pair in combinations(row_ids, 2)}
        for groups in get_resolved_and_true_groups(spark, people)
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) >= 0.95
    assert len(predicted_pairs & true_pairs) / len(true_pairs) >= 0.95


def test_person_resolution_precision_and_recall_with_pension_drift_and_common_names(
    spark,
):
    rng = Random(7)
    names = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(3000)]
    people = []
    for name in rng.choices(
        names, [1 / (rank + 40) for rank in range(len(names))], k=2000
    ):
        pension = rng.uniform(0.05, 0.35)
        pay = rng.lognormvariate(11, 0.7)
        job = rng.choices("ABCDEFGHIJ", k=2)
        first_year, last_year = sorted(rng.choices(range(2018, 2026), k=2))
        people.append([])
        for year in range(first_year, last_year + 1):
            if rng.random() < 0.15:
                job[rng.randrange(2)] = rng.choice("ABCDEFGHIJ")
            pension = pension + rng.uniform(-0.005, 0.01)
            pay = pay * rng.uniform(1, 1.1)
            typo_pos = rng.randrange(9) if rng.random() < 0.03 else 9
            people[-1].append(
                make_raw_row(
                    name[:typo_pos] + name[typo_pos + 1 :],
                    year,
                    *job,
                    round(pay),
                    pension,
                )
            )

    predicted_pairs, true_pairs = (
        {pair for row_ids in groups for pair in combinations(row_ids, 2)}
        for groups in get_resolved_and_true_groups(spark, people)
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) >= 0.9
    assert len(predicted_pairs & true_pairs) / len(true_pairs) >= 0.9


def test_every_raw_row_gets_group_min_src_row_as_person_id(spark, tiny_dir):
    result = person_resolution(spark, tiny_dir).toPandas()
    assert sorted(result.src_row) == sorted(
        row["src_row"] for row in read_rows(tiny_dir, "raw_pay")
    )
    assert (
        result.groupby("person_id").src_row.transform("min") == result.person_id
    ).all()
