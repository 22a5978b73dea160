"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mask, tokenize."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm import stages

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.mask_personal_data),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Return the documents in ``sf_dir`` that pass all stages, with PII masked and token ids added.

    Each stage's output is checkpointed. Pass ``work_dir`` to make an interrupted run resumable.
    """
    return stages.run_stages(spark, STAGES, sf_dir, work_dir)
