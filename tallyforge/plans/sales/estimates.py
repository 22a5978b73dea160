"""Estimate the Japan sales missing from the catalogue, which the reports treat as zero.

Sales span orders of magnitude, and Japan's share varies by publisher. The model is therefore a
ridge regression on log-transformed sales. Its features are the other regions' log sales, with
separate slopes for each missing-value pattern, plus hashed publisher, console and genre.
"""

import math
from itertools import product

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
    year,
)

from tallyforge.functions.numbers import MAX_FINITE_VALUE, clip_infinities, is_known
from tallyforge.models.training import fit, predict
from tallyforge.sources.scratch import materialize

OTHER_REGION_COLUMNS = ("na_sales", "pal_sales", "other_sales")
CATEGORICAL_COLUMNS = ("publisher", "console", "genre")
HASH_BUCKETS = 2**15

# Sales are reported in increments of 0.01 million; log1p is applied to the number of increments.
_SALES_UNIT = 0.01


def _log_transform(sales_col: str) -> Column:
    return log1p(greatest(clip_infinities(sales_col), lit(0.0)) / _SALES_UNIT)


def _sales_features() -> dict[str, Column]:
    features = []
    for pattern in product((False, True), repeat=len(OTHER_REGION_COLUMNS)):
        matches_pattern = array(*map(is_known, OTHER_REGION_COLUMNS)) == lit(
            list(pattern)
        )
        terms = [
            _log_transform(region)
            for region, present in zip(OTHER_REGION_COLUMNS, pattern, strict=True)
            if present
        ]
        features += [
            when(matches_pattern, term).otherwise(0.0) for term in (lit(1.0), *terms)
        ]
    return {f"term_{index}": feature for index, feature in enumerate(features)}


def estimate_japan_sales(catalogue: DataFrame, shrinkage: float = 2.0) -> DataFrame:
    """Return each distinct row with its split (``part``) and ``estimated_jp_sales``, in millions.

    The split is 'missing' for rows without Japan sales, 'test' for every fifth release year and
    'train' otherwise. The model is fitted on 'train' only; estimates are null if that is empty.
    Coefficients are regularized towards 0 as if by ``shrinkage`` pseudo-observations, so rare and
    unseen categories fall back to the baseline share.
    """
    is_test_year = year("release_date") % 5 == 0
    split = (
        when(~is_known("jp_sales"), "missing")
        .when(is_test_year, "test")
        .otherwise("train")
    )
    games = materialize(catalogue.distinct().withColumn("part", split), "games")
    feature_cols = _sales_features()
    features_df = games.withColumns(feature_cols)
    train_df = features_df.filter(col("part") == "train")
    stages = [
        FeatureHasher(
            inputCols=list(CATEGORICAL_COLUMNS),
            outputCol="names",
            numFeatures=HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*feature_cols, "names"], outputCol="features"),
        LinearRegression(
            regParam=shrinkage / max(train_df.count(), 1),
            standardization=False,
            tol=1e-4,
        ),
    ]
    label = _log_transform("jp_sales").alias("label")
    model = fit(
        Pipeline(stages=stages),
        train_df.select(*CATEGORICAL_COLUMNS, *feature_cols, label),
    )
    log_estimate = least(
        greatest("prediction", lit(0.0)), lit(math.log(MAX_FINITE_VALUE))
    )
    estimate = when(col("prediction").isNotNull(), _SALES_UNIT * expm1(log_estimate))
    return predict(model, features_df, estimated_jp_sales=estimate).drop(*feature_cols)
