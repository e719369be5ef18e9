"""Segment customers by order frequency, spend and tipping."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, expr, lit, stddev_pop, zeroifnull

from tiffin.functions.orders import cents, in_valid_range
from tiffin.reports.orders import delivered_orders
from tiffin.schema import ORDERS
from tiffin.sources.tables import read_table
from tiffin.storage.location import Location
from tiffin.storage.workspace import materialize, create_workspace

_FEATURE_EXPRS = ("ln(order_count)", "mean_value", "mean_tip")
_MIN_PARTITIONS = 8
_CUSTOMERS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and the k-means centroids in the standardised feature space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, num_segments: int, seed: int = 0
    ) -> Segmentation:
        """Fit k-means on standardised features. Segments are numbered by ascending order frequency."""
        feature_cols = [expr(feature_expr) for feature_expr in _FEATURE_EXPRS]
        stat_exprs = (array(*map(agg_fn, feature_cols)) for agg_fn in (avg, stddev_pop))
        num_customers, means, stddevs = features_df.agg(count("*"), *stat_exprs).first()
        # Initial centroids are sampled per partition, so a seeded run is only reproducible with a fixed layout.
        num_partitions = max(_MIN_PARTITIONS, num_customers // _CUSTOMERS_PER_PARTITION)
        partitioned = features_df.repartition(
            num_partitions, "customer_id"
        ).sortWithinPartitions("customer_id")
        vectors = partitioned.select(
            array_to_vector(_standardised_features(means, stddevs)).alias("features")
        )
        # The block solver fails when there are fewer distinct points than segments.
        model = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row"
        ).fit(vectors)
        return cls(
            means,
            stddevs,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    @classmethod
    def load(cls, model_dir: Location) -> Segmentation:
        return cls(**(model_dir / "segmentation.json").read_json())

    def save(self, model_dir: Location) -> None:
        (model_dir / "segmentation.json").write_json(asdict(self))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add segment_no, the index of the nearest centroid."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow(point[{axis}] - ({value!r}D), 2)"
                for axis, value in enumerate(centroid)
            )
            for centroid in self.centres
        )
        return (
            features_df.withColumn(
                "point", _standardised_features(self.means, self.deviations)
            )
            .withColumn("distances", expr(f"array({distances_sql})"))
            .selectExpr(
                *features_df.columns,
                "INT(array_position(distances, array_min(distances)) - 1) AS segment_no",
            )
        )


def customer_habits(fact_df: DataFrame) -> DataFrame:
    """Compute each customer's order count, mean value and mean tip over delivered orders with a valid value."""
    return (
        delivered_orders(fact_df.filter(in_valid_range("order_value")), "customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            (avg(cents("order_value")) / 100).alias("mean_value"),
            (avg(zeroifnull(cents("tip_amount"))) / 100).alias("mean_tip"),
        )
    )


def learn_segments(
    fact_df: DataFrame, model_dir: Location, num_segments: int = 5
) -> DataFrame:
    """Fit the model, save its scaling and centroids to ``model_dir`` and assign each customer a segment."""
    features_df = materialize(customer_habits(fact_df))
    if features_df.isEmpty():
        return features_df.withColumn("segment_no", lit(0))
    Segmentation.fit(features_df, num_segments).save(model_dir)
    return Segmentation.load(model_dir).assign(features_df)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments and return each customer's features and segment."""
    return learn_segments(
        read_table(spark, data_dir, ORDERS), create_workspace(spark, "segments")
    )


def _standardised_features(means: list[float], stddevs: list[float]) -> Column:
    """Return the features as an array of z-scores, using 0 for zero-variance features."""
    return array(
        *(
            (expr(feature_expr) - mean) / stddev if stddev else lit(0.0)
            for feature_expr, mean, stddev in zip(_FEATURE_EXPRS, means, stddevs)
        )
    )
