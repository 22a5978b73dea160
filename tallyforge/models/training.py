"""Helpers for reproducible MLlib training and inference.

With no training data, ``fit`` returns None and ``predict`` produces null predictions. An empty
input therefore gives an empty report instead of an error.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.functions.numbers import clip_infinities

SEED = 123
PARALLEL_FITS_SETTING = "spark.tallyforge.parallelFits"
PARALLEL_FITS = 4


@contextmanager
def training_set(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows with infinities clipped, cached for iterative training.

    MLlib draws random numbers per partition in row order. Sorting within partitions makes the draws
    reproducible across runs and when a partition is recomputed after executor loss.
    """
    clipped_cols = {
        name: clip_infinities(name) for name, dtype in rows.dtypes if dtype == "double"
    }
    cached_df = (
        rows.withColumns(clipped_cols).sortWithinPartitions(*rows.columns).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def fit_cached(estimator: Estimator, cached_df: DataFrame) -> Model:
    """Fit the estimator on a non-empty training set and drop the model's training summary.

    The summary references the session and would be serialized into every scoring task, but Spark
    4.1 cannot serialize a session in which ``DataFrame.observe`` has been used. MLlib has no public
    API to drop a summary, so it is kept if a later Spark version lacks the method used here.
    """
    model = estimator.fit(cached_df)
    for stage in model.stages if isinstance(model, PipelineModel) else [model]:
        if getattr(stage, "hasSummary", False):
            with suppress(AttributeError, Py4JError):
                stage._java_obj.setSummary(
                    cached_df.sparkSession._jvm.scala.Option.empty()
                )
    return model


def fit(estimator: Estimator, rows: DataFrame) -> Model | None:
    """Fit the estimator, or return None if ``rows`` is empty. Pass only the columns it needs."""
    with training_set(rows) as cached_df:
        return fit_cached(estimator, cached_df) if cached_df.count() else None


def predict(model: Model | None, rows: DataFrame, **outputs: Column) -> DataFrame:
    """Score the rows and add ``outputs``, expressions over ``prediction`` and ``probability``."""
    if model is None:
        null_predictions = {
            "prediction": lit(None).cast("double"),
            "predicted_label": lit(None).cast("string"),
            "probability": lit(None).cast("array<double>"),
        }
        scored = rows.withColumns(null_predictions)
    else:
        scored = model.transform(rows)
        if "probability" in scored.columns:
            scored = scored.withColumn("probability", vector_to_array("probability"))
    return scored.select(
        *rows.columns, *(expr.alias(name) for name, expr in outputs.items())
    )


def class_probability(class_index: int) -> Column:
    """Return the probability column for ``class_index``, for use as a ``predict`` output."""
    return col("probability")[class_index]


def run_in_parallel(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item in a thread pool, since a single fit leaves executors idle."""
    with ThreadPoolExecutor(
        int(spark.conf.get(PARALLEL_FITS_SETTING, str(PARALLEL_FITS)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
