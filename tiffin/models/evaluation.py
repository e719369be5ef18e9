"""Model evaluation on holdout data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr

from tiffin.operators.running import running_sum, with_running_aggregates
from tiffin.storage.location import Location

logger = logging.getLogger(__name__)

# Default train/holdout cutoff: models are trained on orders before this time and evaluated on the rest.
DEFAULT_HOLDOUT_START = datetime(2025, 11, 17)

Measures = dict[str, float | None]


def round_prediction(prediction: Column) -> Column:
    """Round to six decimals to remove floating-point noise from nondeterministic summation order across tasks."""
    return F.round(prediction, 6)


def mean_squared_error(prediction: Column | str, label_col: str) -> Column:
    """Return an aggregate expression for the MSE against a numeric label, or a boolean one cast to 0 or 1."""
    prediction = col(prediction) if isinstance(prediction, str) else prediction
    return avg(F.pow(prediction - col(label_col).cast("double"), 2))


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> Measures:
    """Compute the exact ROC AUC of each score. Ties count half and null scores rank lowest."""
    unpivoted = df.unpivot(
        label_col,
        [score.cast("double").alias(name) for name, score in scores.items()],
        "name",
        "score",
    )
    counts = unpivoted.groupBy("name", "score").agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).cast("double").alias("negatives"),
    )
    ranked = with_running_aggregates(
        counts, ["name"], ["score"], {"negatives_below": running_sum("negatives")}
    )
    auc = expr(
        "try_divide(sum(positives * (negatives_below + negatives / 2)), sum(positives) * sum(negatives))"
    )
    return dict.fromkeys(scores) | dict(ranked.groupBy("name").agg(auc).collect())


def report_metrics(model_dir: Location, metrics: Measures) -> None:
    """Log a model's metrics and write them to ``model_dir``. A metric is None if there was no data to compute it."""
    logger.info("Evaluation of %s: %s", model_dir, metrics)
    (model_dir / "evaluation.json").write_json(metrics)
