"""Measure feature drift relative to the weekend model's training data.

Cooling and solar power are seasonal, so a model trained in summer sees different distributions in
autumn. Drift metrics detect this without fitting or scoring a model. Readings are deduplicated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    percentile_approx,
    try_divide,
)

from tallyforge.functions.dates import month_start
from tallyforge.plans.power.estimates import LAST_MONTH_START
from tallyforge.plans.power.readings import FEATURES, build_labeled_examples

# Added to every proportion so that the logarithm is defined for empty bins.
SMOOTHING = 1e-4


def _bin_index(feature: str, edges: Sequence[float]) -> Column:
    """Return the bin index, defined as the number of edges below the feature's value."""
    return sum(((col(feature) > edge).cast("int") for edge in edges), lit(0)).alias(
        feature
    )


def _population_stability_index(
    actual_dist: Sequence[Column], expected_dist: Sequence[Column]
) -> Column:
    """Compute the population stability index (PSI) between two lists of bin proportions."""
    return sum(
        (actual - expected) * log((actual + SMOOTHING) / (expected + SMOOTHING))
        for actual, expected in zip(actual_dist, expected_dist, strict=True)
    )


def compute_feature_drift(
    readings: DataFrame, trained_until: datetime = LAST_MONTH_START, num_bins: int = 10
) -> DataFrame:
    """Compute the PSI (``stability_index``) against the training data per UTC month and feature.

    Values are binned by the approximate quantiles of the rows before ``trained_until``. The PSI is
    0 for identical distributions, and a value above 0.25 is a common signal to retrain. It is null
    if there are no training rows. Each window partition holds only one row per month.
    """
    examples_df = build_labeled_examples(readings).withColumn(
        "trained", col("measured_at") < trained_until
    )
    quantiles = [i / num_bins for i in range(1, num_bins)]
    quantile_exprs = [
        percentile_approx(feature, quantiles).alias(feature) for feature in FEATURES
    ]
    edges = examples_df.filter("trained").agg(*quantile_exprs).first()

    def count_training_rows(condition: Column) -> Column:
        return F.sum(count_if(col("trained") & condition)).over(
            Window.partitionBy("feature")
        )

    bin_conditions = [col("band") == i for i in range(num_bins)]
    actual_dist = [count_if(in_bin) / count("*") for in_bin in bin_conditions]
    expected_dist = [
        try_divide(count_training_rows(in_bin), count_training_rows(lit(True)))
        for in_bin in bin_conditions
    ]
    return (
        examples_df.select(
            month_start("measured_at").alias("month"),
            "trained",
            *(_bin_index(feature, edges[feature] or ()) for feature in FEATURES),
        )
        .unpivot(["month", "trained"], FEATURES, "feature", "band")
        .groupBy("month", "feature")
        .agg(
            count("*").alias("readings"),
            _population_stability_index(actual_dist, expected_dist).alias(
                "stability_index"
            ),
        )
        .orderBy("month", "feature")
    )
