"""K-means clustering of pay records by their mix of base pay, overtime, payouts, other cash and benefits."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    array_position,
    col,
    count,
    get,
    least,
    lit,
    max_by,
    posexplode,
    rint,
    sqrt,
    var_pop,
    xxhash64,
)

from wagemill.functions.money import or_zero, total_benefits
from wagemill.operators.frames import checkpoint, computed_once
from wagemill.schema import CASH_PARTS
from wagemill.sources.csv_files import write_csv
from wagemill.sources.delivery import output_folder
from wagemill.sources.tables import read_facts

COMPONENTS = (*CASH_PARTS, "benefits")

# K-means converges when no centroid moves by more than this fraction of the data's total standard deviation.
_TOLERANCE = 0.01

Centroids = list[list[float]]


def compute_pay_mixes(facts_df: DataFrame) -> DataFrame:
    """Compute each component's share of total pay, for facts with a positive total and no negative component.

    Amounts are converted to whole cents, which doubles represent exactly, so equal mixes get identical shares.
    """
    amounts = [*map(or_zero, CASH_PARTS), total_benefits()]
    cents_df = facts_df.select(
        "id", *(rint(amount.cast("double") * 100) for amount in amounts)
    ).toDF("id", *COMPONENTS)
    total = sum(map(col, COMPONENTS))
    valid_df = computed_once(cents_df).filter((least(*COMPONENTS) >= 0) & (total > 0))
    return valid_df.select(
        col("id").alias("fact_id"),
        *((col(name) / total).alias(name) for name in COMPONENTS),
    )


def assign(points_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster_no` of the nearest centroid and the Euclidean `distance` to it."""

    def distance_to(centroid: Sequence[float]) -> Column:
        deltas = [col(name) - share for name, share in zip(COMPONENTS, centroid)]
        return sqrt(sum(delta * delta for delta in deltas))

    distances = array(*map(distance_to, centroids)).cast("array<double>")
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    scored_df = points_df.withColumn("distances", distances)
    return scored_df.select(
        *points_df.columns,
        nearest.alias("cluster_no"),
        array_min("distances").alias("distance"),
    )


def _fit_kmeans(points_df: DataFrame, k: int, seed: int) -> Centroids:
    """Fit k-means using k-means|| initialization and Lloyd's algorithm, both on the full dataset."""
    stddev = sqrt(sum(var_pop(name) for name in COMPONENTS))
    stddev, distinct_count = points_df.select(
        stddev, approx_count_distinct(xxhash64(*COMPONENTS))
    ).first()
    # MLlib fails with fewer than k distinct points. In that case the points themselves are the exact solution.
    if (
        distinct_count <= k
        and len(distinct_points := points_df.select(*COMPONENTS).distinct().take(k)) < k
    ):
        return sorted(map(list, distinct_points), reverse=True)
    features_df = points_df.select(array(*map(or_zero, COMPONENTS)).alias("features"))
    model = KMeans(k=k, seed=seed, initSteps=3, tol=_TOLERANCE * stddev).fit(
        features_df
    )
    return sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )


def fit_centroids(
    points_df: DataFrame, k: int = 5, seed: int = 1
) -> tuple[Centroids, list[int]]:
    """Return the centroids and sizes of `k` non-empty clusters, or fewer if there are too few distinct points.

    Empty clusters are dropped. Until there are `k`, the point furthest from its nearest centroid seeds a new one.
    """
    centroids = _fit_kmeans(points_df, k, seed)
    furthest_mix = [max_by(name, "distance") for name in COMPONENTS]
    aggregates = count("*").alias("size"), array(
        F.max("distance"), *furthest_mix
    ).alias("furthest")
    while True:
        clusters = sorted(
            assign(points_df, centroids)
            .groupBy("cluster_no")
            .agg(*aggregates)
            .collect()
        )
        centroids = [centroids[cluster.cluster_no] for cluster in clusters]
        max_distance, *furthest_point = max(
            (cluster.furthest for cluster in clusters), default=[0]
        )
        if len(centroids) == k or max_distance == 0:
            return centroids, [cluster.size for cluster in clusters]
        centroids.append(furthest_point)


def _build_centroid_table(
    spark: SparkSession, centroids: Centroids, sizes: list[int]
) -> DataFrame:
    exploded_centroids = posexplode(lit(centroids).cast("array<array<double>>")).alias(
        "cluster_no", "shares"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(exploded_centroids)
        .select(
            "cluster_no",
            get(lit(sizes).cast("array<bigint>"), "cluster_no").alias("size"),
            *(
                col("shares")[index].alias(name)
                for index, name in enumerate(COMPONENTS)
            ),
        )
    )


def pay_mix_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign facts to up to five pay mix clusters, and write the centroids and cluster sizes as CSV."""
    output = output_folder(spark, output, "pay-mix-centres")
    points_df = checkpoint(compute_pay_mixes(read_facts(spark, data_dir)))
    centroids, sizes = fit_centroids(points_df)
    write_csv(_build_centroid_table(spark, centroids, sizes), output)
    return assign(points_df, centroids).select("fact_id", "cluster_no", "distance")
