"""Customer clustering on recency, frequency and spend (RFM), instead of fixed segment rules."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.models.storage import StoredModel

FEATURE_COLUMNS = ("recency_days", "frequency", "monetary_gbp")


@dataclass(frozen=True)
class CustomerClusters(StoredModel):
    """k-means centroids over standardized, log-scaled ``FEATURE_COLUMNS``, by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, num_clusters: int = 5, seed: int = 7
    ) -> "CustomerClusters":
        """Fit at most ``num_clusters`` centroids on a materialized customer DataFrame."""
        log_features = [F.log1p(column) for column in FEATURE_COLUMNS]
        count, means, stddevs = customers.agg(
            F.count("*"),
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        if count == 0:
            origin = [0.0] * len(FEATURE_COLUMNS)
            return cls(origin, origin, [origin])
        scaler = cls(means, stddevs, centres=[])
        kmeans_model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row"
        ).fit(
            customers.select(
                array_to_vector(F.array(*scaler._point())).alias("features")
            )
        )
        model = replace(
            scaler,
            centres=[centroid.tolist() for centroid in kmeans_model.clusterCenters()],
        )
        avg_spend = (
            model.assign(customers).groupBy("cluster_no").avg("monetary_gbp").collect()
        )
        sorted_clusters = sorted(avg_spend, key=lambda row: (row[1], row[0]))
        return replace(
            model,
            centres=[
                model.centres[cluster_no - 1] for cluster_no, _ in sorted_clusters
            ],
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the 1-based ``cluster_no`` of the nearest centroid."""
        features = self._point()
        distances = F.array(
            *(
                sum(
                    F.pow(feature - coordinate, 2)
                    for feature, coordinate in zip(features, centroid)
                )
                for centroid in self.centres
            )
        )
        nearest = F.array_position(distances, F.array_min(distances))
        return customers.withColumn("cluster_no", nearest.cast("int"))

    def _point(self) -> list[Column]:
        return [
            (F.log1p(column) - mean) / stddev if stddev > 0 else F.lit(0.0)
            for column, mean, stddev in zip(
                FEATURE_COLUMNS, self.means, self.deviations
            )
        ]
