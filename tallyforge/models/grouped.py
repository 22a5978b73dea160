"""Train and evaluate a separate MLlib random forest for each group in a DataFrame.

The input is written once, partitioned by group, so each fit reads only its own rows. MLlib's random
sampling depends on partitioning, so each group is repartitioned based only on its own rows. A
group's model is therefore independent of the other groups and of the cluster configuration.
"""

import math
from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    monotonically_increasing_id,
    when,
)

from tallyforge.models.forest import Forest, fit_classifier
from tallyforge.models.training import run_in_parallel, predict
from tallyforge.operators.joins import lookup
from tallyforge.sources.scratch import materialize, allocate_scratch_dir

ROWS_PER_TASK = 500_000

_GROUPS_PER_WRITE = 256
_CORRECT_COUNTS_SCHEMA = "number bigint, correct bigint"


def evaluate_per_group(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    labels: Sequence[str],
    forest: Forest,
) -> DataFrame:
    """Fit a forest per group and return its ``train_rows``, ``test_rows`` and ``correct`` counts.

    ``df`` must have a ``label`` column and a boolean ``is_test`` column. ``correct`` counts correct
    test predictions and is null for groups with no test rows or fewer than two training classes.
    """
    spark, is_test = df.sparkSession, col("is_test")
    train_label = when(~is_test, col("label"))
    groups = df.groupBy(key).agg(
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        ((F.min(train_label) != F.max(train_label)) & bool_or(is_test)).alias(
            "learnable"
        ),
    )
    groups = materialize(
        groups.withColumn("number", monotonically_increasing_id()), "groups"
    )
    eligible_groups = groups.filter("learnable")

    examples_dir, counts_dir = (
        allocate_scratch_dir(spark, name) for name in ("examples", "hits")
    )
    examples = lookup(df, eligible_groups, [key]).select(
        *feature_cols, "label", "is_test", "number"
    )
    examples.hint("rebalance", "number").write.parquet(
        examples_dir, partitionBy="number"
    )

    def evaluate_group(group: Row) -> dict:
        reader = spark.read.schema(examples.drop("number").schema)
        group_df = reader.parquet(f"{examples_dir}/number={group.number}")
        num_partitions = math.ceil(group.train_rows / ROWS_PER_TASK)
        train_df = group_df.filter(~is_test).repartition(num_partitions, *feature_cols)
        model = fit_classifier(train_df, feature_cols, forest, labels)
        scored = predict(
            model, group_df.filter(is_test), hit=col("predicted_label") == col("label")
        )
        return {"number": group.number, "correct": scored.filter("hit").count()}

    spark.createDataFrame([], _CORRECT_COUNTS_SCHEMA).limit(0).write.parquet(counts_dir)
    for batch in batched(eligible_groups.toLocalIterator(), _GROUPS_PER_WRITE):
        correct_counts = pa.Table.from_pylist(
            run_in_parallel(spark, evaluate_group, batch)
        )
        spark.createDataFrame(correct_counts, _CORRECT_COUNTS_SCHEMA).coalesce(
            1
        ).write.parquet(counts_dir, mode="append")
    evaluated = groups.join(
        spark.read.schema(_CORRECT_COUNTS_SCHEMA).parquet(counts_dir), "number", "left"
    )
    return evaluated.select(key, "train_rows", "test_rows", "correct")
