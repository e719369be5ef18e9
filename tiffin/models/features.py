"""Order features for linear models. They need no fitted encoder, so any order can be scored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.schema import VALID_RANGES

_FEATURE_RANGES = VALID_RANGES | {"restaurant_rating": (1, 5), "driver_rating": (1, 5)}
_NUM_HASH_BUCKETS = 128


@dataclass(frozen=True)
class OrderFeatures:
    """Encodes the order hour and selected numeric and categorical columns as a ``features`` vector.

    Measures are min-max scaled by their valid range, with a missing indicator for null or out-of-range values.
    Categorical columns are hashed into a fixed number of buckets, regardless of cardinality.
    """

    measures: tuple[str, ...]
    categories: tuple[str, ...]

    def of(self, orders: DataFrame) -> DataFrame:
        """Add the ``features`` column to the orders."""
        return self._with_vector(self._with_inputs(orders)).select(
            *orders.columns, "features"
        )

    def examples(self, orders: DataFrame, label_col: str) -> DataFrame:
        """Return one training row (features, label) per order."""
        return self.of(orders).select(
            "features", col(label_col).cast("double").alias("label")
        )

    def _with_inputs(self, orders: DataFrame) -> DataFrame:
        input_cols = {"_hour": F.hour("order_date")}
        for name in self.measures:
            lower, upper = _FEATURE_RANGES[name]
            scaled = f"(DOUBLE({name}) - {lower}) / {upper - lower} - 0.5"
            input_cols[f"_{name}"] = F.expr(
                f"IF({name} BETWEEN {lower} AND {upper}, {scaled}, NULL)"
            )
        return orders.withColumns(input_cols)

    def _with_vector(self, df: DataFrame) -> DataFrame:
        numeric_exprs = {f"_hour_{hour}": f"_hour <=> {hour}" for hour in range(24)}
        for name in self.measures:
            numeric_exprs |= {
                f"_{name}_or_0": f"nvl(_{name}, 0)",
                f"_{name}_is_missing": f"_{name} IS NULL",
            }
        encoded = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in numeric_exprs.items())
        )
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_BUCKETS,
            inputCols=list(self.categories),
            outputCol="_hashed",
        )
        return VectorAssembler(
            inputCols=[*numeric_exprs, "_hashed"], outputCol="features"
        ).transform(hasher.transform(encoded))
