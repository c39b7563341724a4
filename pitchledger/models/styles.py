"""Cluster teams into playing styles by goals scored and conceded."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, hypot, lit, struct

from pitchledger.operators.standings import compute_team_records
from pitchledger.sources.storage import materialize

_STYLE_FEATURES = ("scored", "conceded")


def cluster_teams_by_style(
    matches: DataFrame, num_clusters: int = 4, min_matches: int = 30, seed: int = 42
) -> DataFrame:
    """Run k-means on the mean goals for and against of teams with at least ``min_matches``.

    Clusters are numbered in ascending order of goals scored.
    """
    teams = materialize(
        compute_team_records(matches)
        .where(col("played") >= min_matches)
        .select(
            "team",
            "played",
            (col("goals_for") / col("played")).alias("scored"),
            (col("goals_against") / col("played")).alias("conceded"),
        )
    )

    def build_candidate(cluster_id: int, centroid: tuple[float, float]) -> Column:
        return struct(
            hypot(col("scored") - centroid[0], col("conceded") - centroid[1]).alias(
                "distance"
            ),
            lit(cluster_id).alias("cluster_id"),
            lit(centroid[0]).alias("centre_scored"),
            lit(centroid[1]).alias("centre_conceded"),
        )

    # If no team qualifies, a placeholder centroid preserves the schema of the empty result.
    centroids = sorted(_fit_centroids(teams, num_clusters, seed)) or [(0.0, 0.0)]
    nearest = array_min(
        array(*(build_candidate(*cluster) for cluster in enumerate(centroids)))
    )
    return (
        teams.withColumn("nearest", nearest)
        .select(*teams.columns, "nearest.*")
        .drop("distance")
    )


def _fit_centroids(
    teams: DataFrame, num_clusters: int, seed: int
) -> list[tuple[float, float]]:
    points = teams.select(*_STYLE_FEATURES).distinct().take(num_clusters + 1)
    if len(points) <= num_clusters:
        return [tuple(point) for point in points]
    kmeans = KMeans(k=num_clusters, seed=seed, initSteps=3, tol=0.002, maxIter=100)
    model = kmeans.fit(
        teams.select(array_to_vector(array(*_STYLE_FEATURES)).alias("features"))
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
