"""Entity resolution: identify the raw records that belong to the same person.

Records are grouped into stints: one person's years in one job under one spelling. A stint with a misspelled name is
linked to the stint whose gap it fills, and each job end is linked to the most likely next job start. Links are ranked
against competing candidates, so a conflict drops only the higher-cost link. Ambiguous records are left unlinked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    flatten,
    getbit,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    log,
    log2,
    regexp_replace,
    rint,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wagemill.functions.money import safe_divide
from wagemill.functions.text import normalize_for_matching
from wagemill.operators.cleaning import KEY_STEPS, MONEY_STEPS, clean
from wagemill.operators.components import connected_components
from wagemill.operators.frames import checkpoint, computed_once, union_all
from wagemill.operators.similarity import find_one_edit_pairs
from wagemill.operators.skew import salted_left_join, with_group_figures
from wagemill.schema import CLEAN_AMOUNTS, EMPLOYEE_KEY, FACT_KEY
from wagemill.sources.tables import read_for_parsing

# Lowercase placeholder names that do not identify a person.
PLACEHOLDER_NAMES = (
    "",
    "withheld",
    "redacted",
    "unknown",
    "vacant",
    "n/a",
    "none",
    "null",
)

_CELL_KEY = (*EMPLOYEE_KEY, "tier")
_UNKNOWN_TIER = 0
# Maximum pension tier change between a person's consecutive records, and the change assumed if a tier is unknown.
_MAX_DRIFT, _UNKNOWN_DRIFT = 4, 2
# Maximum pay ratio between two linked jobs when both department and title change.
_MAX_PAY_FACTOR = 4
# All job starts in a block have the same year gap and tier distance from a given job end.
_BLOCKING_KEY = ("name", "year", "tier")


def pension_tier() -> Column:
    """Bucket retirement contributions in 0.5% steps of base pay. Tiers drift slowly, so they disambiguate names."""
    tier = rint(
        safe_divide(col("retirement_contributions_city_paid"), col("base_pay")) * 200
    )
    return when(tier.between(1, 200), tier).otherwise(_UNKNOWN_TIER).cast("int")


def _tier_distance(left: Column, right: Column) -> Column:
    return coalesce(F.abs(left - right), lit(_UNKNOWN_DRIFT))


def _history_aggregates() -> list[Column]:
    """Return aggregates that merge histories: distinct `years`, maximum `pay`, and the first and last known tier."""
    years = array_distinct(flatten(collect_list("years"))).alias("years")
    return [
        years,
        F.max("pay").alias("pay"),
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
    ]


def _with_record_ids(raw_df: DataFrame) -> DataFrame:
    """Return each row's `cleaned` keys, normalized keys, tier, and `record` (the lowest `src_row` among duplicates)."""
    df = clean(raw_df, [*MONEY_STEPS, *KEY_STEPS, computed_once]).select(
        "src_row",
        "fiscal_year",
        struct(*FACT_KEY).alias("cleaned"),
        *(normalize_for_matching(col(column)).alias(column) for column in EMPLOYEE_KEY),
        pension_tier().alias("tier"),
        col("base_pay").cast("double").alias("pay"),
        xxhash64(*CLEAN_AMOUNTS).alias("amounts"),
    )
    return with_group_figures(
        checkpoint(df),
        [*FACT_KEY, "amounts"],
        spread_by="src_row",
        record=F.min("src_row"),
    )


def _assign_stints(records_df: DataFrame) -> DataFrame:
    """Assign a `stint` ID to each name, job and tier group whose records could belong to one person.

    A name and job with at most one record per year is a single stint. Otherwise several people share the name, and
    their records are split at tier gaps larger than `_MAX_DRIFT`, falling back to exact tier. Groups that are still
    ambiguous get no stint.
    """
    known_tier = when(col("tier") != _UNKNOWN_TIER, struct("fiscal_year", "tier"))
    groups_df = records_df.groupBy(*_CELL_KEY).agg(
        F.min("record").alias("first"),
        count("*").alias("records"),
        collect_set("fiscal_year").alias("years"),
        F.max("pay").alias("pay"),
        F.min(known_tier).alias("opening"),
        F.max(known_tier).alias("closing"),
    )
    job_window = Window.partitionBy(*EMPLOYEE_KEY)
    band_window = Window.partitionBy(*EMPLOYEE_KEY, "band")
    is_gap = col("tier") - lag("tier").over(job_window.orderBy("tier")) > _MAX_DRIFT
    groups_df = groups_df.withColumn("leap", is_gap).withColumn(
        "band", count_if("leap").over(job_window.orderBy("tier"))
    )

    def stint_id_if_unambiguous(window: WindowSpec) -> Column:
        year_count = size(array_distinct(flatten(collect_list("years").over(window))))
        return when(
            F.sum("records").over(window) == year_count, F.min("first").over(window)
        )

    tier_stint_id = when(col("records") == size("years"), col("first"))
    stint_id = coalesce(
        stint_id_if_unambiguous(job_window),
        stint_id_if_unambiguous(band_window),
        tier_stint_id,
    )
    return groups_df.withColumns(
        {"spelling": F.min("first").over(job_window), "stint": stint_id}
    ).filter("stint IS NOT NULL")


def _select_lowest_cost_links(links_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the link with the lowest `cost` in each `group_cols` group."""
    return (
        links_df.groupBy(*group_cols)
        .agg(F.min(struct("cost", "a", "b")).alias("best"))
        .select("best.*")
    )


def _link_stint_variants(stints_df: DataFrame) -> DataFrame:
    """Link each stint `a` to a longer stint `b` that differs by a typo or a missing initial, title or department.

    Their years must not overlap. If several variants fill the same year of `b`, only the lowest-cost one is linked.
    """
    spellings_df = stints_df.select("spelling", *EMPLOYEE_KEY).distinct()
    omissions = {
        "name": regexp_replace("name", r" \p{L}\.?\z", ""),
        "department": lit(""),
        "job_title": lit(""),
    }
    partial_keys_df = union_all(
        spellings_df.withColumn(column, value) for column, value in omissions.items()
    )
    omission_pairs_df = partial_keys_df.alias("whole").join(
        spellings_df.alias("part"), list(EMPLOYEE_KEY)
    )
    omission_pairs_df = omission_pairs_df.selectExpr(
        "whole.spelling AS a", "part.spelling AS b"
    ).filter("a != b")
    typo_pairs_df = find_one_edit_pairs(
        spellings_df, "name", ["department", "job_title"]
    )
    pairs_df = typo_pairs_df.union(omission_pairs_df).selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            stints_df.select(
                col("spelling").alias(side), struct("*").alias(f"stint_{side}")
            ),
            side,
        )
    variant, main = col("stint_a"), col("stint_b")
    priority = [
        struct(size(stint.years).alias("years"), (-stint.stint).alias("age"))
        for stint in (variant, main)
    ]
    drift = least(
        _tier_distance(variant.opening.tier, main.closing.tier),
        _tier_distance(variant.closing.tier, main.opening.tier),
    )
    is_match = (
        (priority[0] < priority[1])
        & ~arrays_overlap(variant.years, main.years)
        & (drift <= _MAX_DRIFT)
    )
    links_df = _select_lowest_cost_links(
        pairs_df.filter(is_match).select(
            drift.alias("cost"), variant.stint.alias("a"), main.stint.alias("b")
        ),
        "a",
    )
    link_years_df = links_df.join(
        stints_df.select(col("stint").alias("a"), explode("years").alias("year")), "a"
    )
    is_best = (
        row_number().over(Window.partitionBy("b", "year").orderBy("cost", "a")) == 1
    )
    ranked_df = (
        link_years_df.withColumn("wins", is_best)
        .groupBy("a", "b")
        .agg(every("wins").alias("wins"))
    )
    return ranked_df.filter("wins").select("a", "b")


def _build_blocked_events(jobs_df: DataFrame) -> DataFrame:
    """Emit each job's start event in its own block, and its end event in every block within year and tier range."""
    sort_key = struct(
        array_min("years").alias("first"), array_max("years").alias("last"), "stint"
    ).alias("order")

    def build_events(tier_col: str, is_start: bool) -> DataFrame:
        pay = greatest("pay", lit(1.0)).alias("pay")
        job = struct("department", "job_title").alias("job")
        event = struct(col(tier_col).alias("tier"), pay, sort_key, job).alias("own")
        return jobs_df.select(
            explode("names").alias("name"), event, lit(is_start).alias("is_start")
        )

    starts_df = build_events("opening.tier", True).withColumns(
        {"year": col("own.order.first"), "tier": col("own.tier")}
    )
    last_year = col("own.order.last")
    ends_df = build_events("closing.tier", False).withColumn(
        "year", explode(sequence(last_year, last_year + 2))
    )
    ends_df = ends_df.join(
        starts_df.select(*_BLOCKING_KEY).distinct(), ["name", "year"]
    )
    return starts_df.unionByName(
        ends_df.filter(_tier_distance(col("own.tier"), col("tier")) <= _MAX_DRIFT)
    )


def _explode_event_spans(events_df: DataFrame) -> DataFrame:
    """Explode each block's events into `span` groups, so that a job end is compared only with starts of later jobs.

    Ordered latest first, these are the starts at a lower position (`place`) than the end. At the highest bit where the
    two positions differ, the start has 0 and the end has 1. That bit and the higher bits identify their span, as in a
    Fenwick tree, so the number of copies per event is logarithmic in the block size.
    """
    block_window = Window.partitionBy(*_BLOCKING_KEY)
    is_start = col("is_start")
    pos = col("place")
    max_end_pos = col("reach")
    later_window = block_window.orderBy(desc("own.order"), "is_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    events_df = events_df.withColumn("place", count_if(is_start).over(later_window))
    events_df = events_df.withColumn(
        "reach", F.max(when(~is_start, pos)).over(block_window)
    )
    events_df = events_df.filter(when(is_start, pos < max_end_pos).otherwise(pos > 0))
    events_df = events_df.withColumn("top", ceil(log2(max_end_pos)).cast("int"))
    # An end that can pair with every start needs only one span.
    events_df = events_df.withColumn(
        "place", when(pos == max_end_pos, expr("shiftleft(1L, top)")).otherwise(pos)
    )
    events_df = events_df.withColumn("bit", explode(sequence(lit(0), "top")))
    span = struct("bit", expr("shiftright(place, bit + 1)").alias("above")).alias(
        "span"
    )
    return events_df.filter((getbit(pos, "bit") == 0) == is_start).select(
        *_BLOCKING_KEY, span, "own", is_start
    )


def _find_job_change_candidates(jobs_df: DataFrame) -> DataFrame:
    """Generate candidate pairs of a job end (`old`) and a job start (`new`), including the best start for every end.

    Within a block, cost depends only on pay similarity and a matching department or title. Each end is therefore paired
    with the nearest start below and above its pay: overall, and within its department, its title and both. Because its
    own job may be ineligible, it is also paired with the nearest start whose job differs from that candidate's. Ties
    are broken by the lowest stint ID.
    """
    department = col("own.job.department")
    title = col("own.job.job_title")
    wildcard = lit(None).cast("string")
    match_keys = array(
        *(
            array(dept_key, title_key)
            for dept_key in (department, wildcard)
            for title_key in (title, wildcard)
        )
    )
    events_df = _explode_event_spans(_build_blocked_events(jobs_df)).withColumn(
        "shared", explode(match_keys)
    )
    window = Window.partitionBy(*_BLOCKING_KEY, "span", "shared")
    is_start = col("is_start")
    event = col("own")
    for side, pay_order in {
        "below": event.pay.asc(),
        "above": event.pay.desc(),
    }.items():
        preceding = window.orderBy(
            pay_order, ~is_start, event.order.stint.desc()
        ).rowsBetween(Window.unboundedPreceding, -1)
        events_df = events_df.withColumn(
            side, last(when(is_start, event), ignorenulls=True).over(preceding)
        )
        other_job = when(is_start & (event.job != col(side).job), col(side))
        events_df = events_df.withColumn(
            f"other_{side}", last(other_job, ignorenulls=True).over(preceding)
        )
    nearest = explode(array("below", "other_below", "above", "other_above"))
    return (
        events_df.filter(~is_start)
        .select(event.alias("old"), nearest.alias("new"))
        .filter("new IS NOT NULL")
    )


def _link_job_changes(jobs_df: DataFrame) -> DataFrame:
    """Link each job `a` to the same person's next job `b`, with at most one successor and one predecessor per job.

    The next job must start zero to two years after the previous one ends. If both department and title change,
    it must start within one year and the pay ratio must not exceed `_MAX_PAY_FACTOR`.
    """
    old, new = col("old"), col("new")
    change_count = sum(
        (old.job[field] != new.job[field]).cast("int")
        for field in ("department", "job_title")
    )
    drift = _tier_distance(old.tier, new.tier)
    year_gap = new.order.first - old.order.last
    pay_ratio = greatest(old.pay, new.pay) / least(old.pay, new.pay)
    is_plausible = (change_count < 2) | (
        (year_gap < 2) & (pay_ratio <= _MAX_PAY_FACTOR)
    )
    cost = drift / 2 + change_count + year_gap**2 / 2 + log(pay_ratio) / 4
    pairs_df = _find_job_change_candidates(checkpoint(jobs_df)).filter(
        (change_count + year_gap > 0) & is_plausible
    )
    links_df = pairs_df.select(cost, old.order.stint, new.order.stint).toDF(
        "cost", "a", "b"
    )
    return _select_lowest_cost_links(
        _select_lowest_cost_links(links_df, "a"), "b"
    ).select("a", "b")


def _assign_person_ids(groups_df: DataFrame) -> DataFrame:
    """Assign a `person` ID to each linked stint using connected components."""
    stints_df = checkpoint(
        groups_df.groupBy("stint", "spelling", *EMPLOYEE_KEY).agg(
            *_history_aggregates()
        )
    )
    variants_df = checkpoint(_link_stint_variants(stints_df))
    merged_df = stints_df.join(variants_df.toDF("stint", "main"), "stint", "left")
    merged_df = merged_df.withColumn("stint", coalesce("main", "stint"))
    job_aggs = [F.max(column).alias(column) for column in ("department", "job_title")]
    jobs_df = merged_df.groupBy("stint").agg(
        collect_set("name").alias("names"), *job_aggs, *_history_aggregates()
    )
    return connected_components(
        variants_df.union(_link_job_changes(jobs_df))
    ).selectExpr("node AS stint", "component AS person")


def resolve_persons(
    raw_df: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Return one row per input row with its `person_id` (that person's lowest `src_row`) and match `basis`.

    The basis is `linked` if the person has multiple stints and `one_stint` if they have one. It is `unidentifiable`
    for placeholder names and indistinguishable people with the same name, where only exact duplicates share an ID.
    """
    df = checkpoint(_with_record_ids(raw_df))
    deduplicated_df = df.filter(
        (col("src_row") == col("record")) & ~col("name").isin(*placeholders)
    )
    groups_df = checkpoint(_assign_stints(deduplicated_df))
    persons_df = groups_df.select(*_CELL_KEY, "stint").join(
        _assign_person_ids(groups_df), "stint", "left"
    )
    basis = (
        when(isnotnull("person"), "linked")
        .when(isnotnull("stint"), "one_stint")
        .otherwise("unidentifiable")
    )
    return salted_left_join(df, persons_df, _CELL_KEY, spread_by="src_row").select(
        "src_row",
        coalesce("person", "stint", "record").alias("person_id"),
        "cleaned.*",
        basis.alias("basis"),
    )


def person_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve `raw_pay` records to people, handling typos, job changes, shared names and redacted names."""
    return resolve_persons(read_for_parsing(spark, data_dir, "raw_pay"))
