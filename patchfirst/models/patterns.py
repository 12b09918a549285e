"""Cluster score histories into common patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.runtime.scratch import materialize


def cluster_patterns(points: DataFrame, clusters: int = 6, seed: int = 1) -> DataFrame:
    """Cluster CVEs by mean score, range and net change with k-means.

    Clusters are numbered by ascending mean score, so cluster 0 contains the low-scoring CVEs.
    """
    score = F.col("epss_score")
    net_change = F.max_by(score, "score_date") - F.min_by(score, "score_date")
    stats_df = materialize(
        points.groupBy("cve_id").agg(
            F.avg(score).alias("mean_score"),
            (F.max(score) - F.min(score)).alias("score_range"),
            net_change.alias("net_change"),
        )
    )
    if stats_df.isEmpty():
        return stats_df.withColumn("cluster_id", F.lit(0))
    features = array_to_vector(F.array("mean_score", "score_range", "net_change"))
    features_df = stats_df.withColumn("features", features)
    # The default solver fails if there are fewer distinct feature vectors than clusters.
    model = KMeans(k=clusters, seed=seed, tol=0.001, solver="row").fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *stats_df.columns, cluster_ids[F.col("prediction")].alias("cluster_id")
    )
