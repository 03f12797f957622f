"""Entity resolution for people split across employee records by a typo, a promotion or a transfer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from wagemill.operators.components import connected_components
from wagemill.operators.frames import checkpoint
from wagemill.operators.similarity import (
    find_one_edit_pairs,
    prefilter_by_prefix_suffix,
)
from wagemill.operators.skew import with_group_figures
from wagemill.session import get_shuffle_partitions
from wagemill.sources.tables import read_warehouse

_JOB_KEY = ("department_id", "job_title_id")
_EMPLOYEES_PER_TILE = 500


def find_similar_names(employees: DataFrame) -> DataFrame:
    """Find all pairs of employees with the same department and title whose non-empty names are within edit distance 1.

    Most employees have no similar name and are filtered out first. Fuzzy matching runs on the remaining
    distinct spellings, which are then joined back to their employees. Employees are bucketed into tiles so
    that the many pairs for a frequent name are generated across multiple tasks.
    """
    candidates = checkpoint(
        prefilter_by_prefix_suffix(
            employees.filter(col("name") != ""), "name", _JOB_KEY
        )
    )
    aggregates = {"spelling": F.min("id"), "holders": count("*")}
    with_name_stats = with_group_figures(
        candidates, [*_JOB_KEY, "name"], spread_by="id", **aggregates
    )
    with_tiles = checkpoint(
        with_name_stats.withColumn("tiles", ceil(col("holders") / _EMPLOYEES_PER_TILE))
    )
    spellings = with_tiles.filter(col("id") == col("spelling"))

    exact_matches = spellings.filter(col("holders") > 1).selectExpr(
        "spelling AS a", "spelling AS b"
    )
    pairs = (
        find_one_edit_pairs(spellings, "name", _JOB_KEY)
        .unionByName(exact_matches)
        .join(spellings.selectExpr("spelling AS a", "tiles AS tiles_a"), "a")
        .join(spellings.selectExpr("spelling AS b", "tiles AS tiles_b"), "b")
    )
    for side in "ab":
        tile_members = with_tiles.select(
            col("spelling").alias(side),
            pmod(xxhash64("id"), "tiles").alias(f"tile_{side}"),
            struct("id", "name").alias(f"holder_{side}"),
        )
        pairs = pairs.withColumn(
            f"tile_{side}", explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        )
        join_keys = [side, f"tile_{side}"]
        pairs = pairs.repartition(
            get_shuffle_partitions(employees.sparkSession), *join_keys
        ).join(tile_members, join_keys)

    first = least("holder_a", "holder_b")
    second = greatest("holder_a", "holder_b")
    return pairs.filter("a != b OR holder_a.id < holder_b.id").select(
        first["id"].alias("id_a"),
        second["id"].alias("id_b"),
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        (col("a") != col("b")).cast("int").alias("edits"),
    )


def _build_career_edges(employees: DataFrame, facts: DataFrame) -> DataFrame:
    """Build graph edges that connect exactly the linked employees, without enumerating every linked pair.

    Transitions are grouped by name, department or title, and year. Within a group, every record that ends in
    that year is linked to every record that starts in that year or the next. A group with both kinds is
    connected, so one edge from each member to the group's minimum id is sufficient.
    """
    year_ranges = facts.groupBy(col("employee_id").alias("id")).agg(
        F.min("fiscal_year").alias("first"), F.max("fiscal_year").alias("last")
    )
    events = (
        checkpoint(employees.filter(col("name") != "").join(year_ranges, "id"))
        .select("*", posexplode(array(*_JOB_KEY)).alias("shared_kind", "shared_id"))
        .select(
            "*",
            expr(
                "stack(3, last, true, first, false, first - 1, false) AS (year, ends)"
            ),
        )
    )
    transitions = with_group_figures(
        events,
        ["name", "shared_kind", "shared_id", "year"],
        spread_by="id",
        lowest=F.min("id"),
        any_ends=F.max("ends"),
        all_end=F.min("ends"),
    )
    return transitions.filter("any_ends AND NOT all_end").selectExpr(
        "id AS a", "lowest AS b"
    )


def assign_career_ids(employees: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign each employee a `career_id`, the minimum id in their connected component of linked employees.

    Two employees are linked if they have the same non-empty name, share a department or a title, and one
    starts in the other's last year or the year after.
    """
    components = connected_components(_build_career_edges(employees, facts))
    return employees.join(components, col("id") == col("node"), "left").select(
        col("id").alias("employee_id"),
        coalesce("component", "id").alias("career_id"),
        coalesce("size", lit(1)).alias("career_size"),
    )


def similar_employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate employees: the same department and title, and names within edit distance 1."""
    return find_similar_names(read_warehouse(spark, data_dir, ["employees"]).employees)


def career_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link employee records split by promotions and transfers into careers."""
    warehouse = read_warehouse(spark, data_dir, ["employees", "compensation"])
    return assign_career_ids(warehouse.employees, warehouse.compensation)
