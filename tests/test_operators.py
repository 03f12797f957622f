"""Test distributed operators against brute-force results, with hot keys and shuffle joins. All names are synthetic."""

from bisect import bisect_right
from itertools import accumulate, combinations, product
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.support import create_df, money, collect_sorted_rows, without_broadcasts
from wagemill.operators.components import connected_components
from wagemill.operators.ranking import (
    ID_BLOCKS,
    with_running_total,
    top_k_per_group,
    with_pay_rank,
)
from wagemill.operators.skew import salted_left_join, with_group_figures, drop_hot_keys
from wagemill.plans.analysis import identity
from wagemill.plans.analysis.identity import assign_career_ids, find_similar_names


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    with without_broadcasts(spark):
        yield


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def pay() -> list[tuple]:
    """Return pay rows skewed towards one group and one amount, including block-boundary and extreme values."""
    rng = Random(1)
    boundary_values = [
        0,
        -0.01,
        655.35,
        655.36,
        -655.36,
        -655.37,
        59_999_999_999.94,
        -59_999_999_999.94,
    ]
    amounts = (
        [100] * 6000
        + boundary_values * 3
        + [rng.randrange(-(10**6), 10**7) / 100 for _ in range(2000)]
    )
    groups = rng.choices("ABC", [90, 9, 1], k=len(amounts) - 1) + ["alone"]
    return [
        (fact_id, group, money(amount))
        for fact_id, (group, amount) in enumerate(zip(groups, amounts))
    ]


@pytest.fixture
def pay_rows(spark, pay):
    return create_df(spark, "fact_id bigint, team string, amount decimal(17,2)", pay)


def sorted_pay_by_team(pay) -> dict[str, list]:
    teams = {team for _, team, _ in pay}
    return {
        team: sorted(amount for _, row_team, amount in pay if row_team == team)
        for team in teams
    }


def reference_ranks(pay) -> list[tuple]:
    pay_by_team = sorted_pay_by_team(pay)
    return [
        (
            key,
            team,
            amount,
            1 + len(pay_by_team[team]) - bisect_right(pay_by_team[team], amount),
        )
        for key, team, amount in pay
    ]


def test_pay_rank_is_exact_and_spreads_hot_amount_across_partitions(pay, pay_rows):
    ranked_df = with_pay_rank(pay_rows, "amount", ["team"])
    assert collect_sorted_rows(ranked_df) == reference_ranks(pay)
    assert max_partition_share(ranked_df) < 0.35


@pytest.mark.parametrize("k", [1, 30])
def test_top_k_per_group_keeps_all_ties(pay, pay_rows, k):
    assert collect_sorted_rows(top_k_per_group(pay_rows, "amount", ["team"], k)) == [
        row for row in reference_ranks(pay) if row[-1] <= k
    ]


def test_running_total_supports_full_bigint_key_range(spark):
    rng = Random(2)
    keys = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63) for _ in range(5)}
        | {2**63 - 1}
    )
    weights = [rng.randrange(5) for _ in keys]
    weights_df = create_df(spark, "key bigint, weight bigint", zip(keys, weights))
    result = collect_sorted_rows(
        with_running_total(weights_df, [], col("key"), "weight", ID_BLOCKS),
        "key",
        "below",
        "size",
    )
    assert result == [
        (key, prefix_sum, sum(weights))
        for key, prefix_sum in zip(keys, accumulate(weights, initial=0))
    ]


@pytest.fixture
def mostly_one_key(spark):
    return spark.range(100_000).withColumn(
        "key", when(col("id") < 90_000, 0).otherwise(col("id"))
    )


def test_salted_left_join_matches_plain_join_and_spreads_hot_key(spark, mostly_one_key):
    lookup_df = spark.range(0, 100_000, 2).selectExpr("id AS key", "id + 1 AS found")
    joined_df = salted_left_join(mostly_one_key, lookup_df, ["key"], spread_by="id")
    assert collect_sorted_rows(joined_df, "id", "found") == collect_sorted_rows(
        mostly_one_key.join(lookup_df, "key", "left"), "id", "found"
    )
    assert max_partition_share(joined_df) < 0.45


def test_group_aggregates_spread_hot_key_across_partitions(mostly_one_key):
    aggregations = {"rows": count("*"), "last": F.max("id")}
    result_df = with_group_figures(
        mostly_one_key, ["key"], spread_by="id", **aggregations
    )
    expected = [
        (row_id, 90_000, 89_999) if row_id < 90_000 else (row_id, 1, row_id)
        for row_id in range(100_000)
    ]
    assert collect_sorted_rows(result_df, "id", "rows", "last") == expected
    assert max_partition_share(result_df) < 0.35


def test_drop_hot_keys_removes_hot_key_and_keeps_unique_keys(mostly_one_key):
    assert collect_sorted_rows(drop_hot_keys(mostly_one_key, ["key"]), "id") == [
        (row_id,) for row_id in range(90_000, 100_000)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(-200, 200)] + [
        (5000, leaf) for leaf in range(1000, 3000)
    ]
    edges += [
        (rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(220)
    ] * 2
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    result_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_similar_names_returns_all_pairs_within_one_edit(spark):
    names = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé😀", repeat=length)
    ]
    employees = [(key, name, 1, key % 5 // 4) for key, name in enumerate(names * 2)]
    expected = [
        (a[0], b[0], a[1], b[1], edits)
        for a, b in combinations(employees, 2)
        if a[1] and b[1] and a[3] == b[3] and (edits := edit_distance(a[1], b[1])) <= 1
    ]
    assert (
        collect_sorted_rows(
            find_similar_names(create_df(spark, "employees", employees))
        )
        == expected
    )


def test_similar_names_compares_long_names_without_truncation(spark):
    prefix, suffix = "ab" * 20_000, "cd" * 20_000
    names = [
        prefix + suffix,
        prefix + "x" + suffix,
        prefix + suffix[:-1] + "x",
        prefix + suffix[:-2] + "dc",
    ]
    pairs_df = find_similar_names(
        create_df(
            spark, "employees", [(key, name, 1, 1) for key, name in enumerate(names)]
        )
    )
    assert collect_sorted_rows(pairs_df, "id_a", "id_b") == [(0, 1), (0, 2)]


def test_similar_names_detects_typos_at_every_position_and_name_length(spark):
    typo_pairs = [
        (name, name[:pos] + replacement + name[pos + 1 :])
        for name in accumulate("abcdéfgh😀jklmnopq")
        for pos in range(len(name))
        for replacement in ("", "x")
    ]
    employees = [
        (2 * title_id + offset, name, 1, title_id)
        for title_id, pair in enumerate(typo_pairs)
        for offset, name in enumerate(pair)
    ]
    expected = [
        (2 * title_id, 2 * title_id + 1, *pair, 1)
        for title_id, pair in enumerate(typo_pairs)
        if all(pair)
    ]
    assert (
        collect_sorted_rows(
            find_similar_names(create_df(spark, "employees", employees))
        )
        == expected
    )


def test_similar_names_prunes_names_without_candidate_matches_before_grouping(
    spark, monkeypatch
):
    grouping_spy = Mock(wraps=with_group_figures)
    monkeypatch.setattr(identity, "with_group_figures", grouping_spy)
    names = [
        "Doe,Jo",
        "Doe,Joe",
        "Roe,Sam",
        "Roe,Sam",
        "Poe,Al",
        "Moe,Christine",
        "Moe,Christopher",
    ]
    employees = [
        *((key, name, 1, 1) for key, name in enumerate(names)),
        (9, "Poe,Al", 1, 2),
    ]
    assert collect_sorted_rows(
        find_similar_names(create_df(spark, "employees", employees)), "id_a", "id_b"
    ) == [(0, 1), (2, 3)]
    assert collect_sorted_rows(grouping_spy.call_args.args[0], "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_similar_names_detects_typo_among_many_names_with_common_prefix(spark):
    rng = Random(4)
    names = [f"Vacant post {rng.getrandbits(64):x}" for _ in range(3000)]
    employees = [(key, name, 1, 1) for key, name in enumerate([*names, names[7] + "x"])]
    assert collect_sorted_rows(
        find_similar_names(create_df(spark, "employees", employees)), "id_a", "id_b"
    ) == [(7, 3000)]


def test_similar_names_handles_nulls_and_duplicate_ids(spark):
    blank_name_cases = [
        (1, None, 1, 1),
        (2, None, 1, 1),
        (3, "", 1, 1),
        (4, "", 1, 1),
        (5, "A", 1, 1),
    ]
    null_key_cases = [
        (6, "Doe,Jo", None, 2),
        (7, "Doe,Joe", None, 2),
        (None, "Doe,Jo", None, 2),
    ]
    duplicate_id_cases = [
        (8, "Roe,Sam", 1, 3),
        (9, "Roe,Sam", 1, 3),
        (9, "Roe,Sam", 1, 3),
        (9, "Poe,Al", 1, 3),
    ]
    pairs_df = find_similar_names(
        create_df(
            spark, "employees", blank_name_cases + null_key_cases + duplicate_id_cases
        )
    )
    assert collect_sorted_rows(pairs_df, "id_a", "id_b", "edits") == [
        (None, 7, 1),
        (6, 7, 1),
        (8, 9, 0),
        (8, 9, 0),
    ]


def test_similar_names_emits_each_pair_once_for_high_frequency_names(spark):
    employees = [
        (key, "Withheld" if key < 1200 else "Witheld", 1, 1) for key in range(1800)
    ]
    pairs_df = find_similar_names(create_df(spark, "employees", employees))
    counts_df = pairs_df.selectExpr(
        "count(*)", "count(DISTINCT id_a, id_b)", "count_if(id_a < id_b)", "sum(edits)"
    )
    assert tuple(counts_df.first()) == (*[1800 * 1799 // 2] * 3, 1200 * 600)


def test_placeholder_name_forms_one_career_without_pairwise_join(spark):
    num_rows = 100_000
    employees_df = spark.range(num_rows).selectExpr(
        "id", "'Withheld' AS name", "1L AS department_id", "id AS job_title_id"
    )
    facts_df = spark.range(num_rows).selectExpr(
        "id AS employee_id", "IF(id = 0, 2010, 2021 + INT(id % 4)) AS fiscal_year"
    )
    result_df = (
        assign_career_ids(employees_df, facts_df)
        .groupBy("career_id", "career_size")
        .count()
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1),
        (1, num_rows - 1, num_rows - 1),
    ]
