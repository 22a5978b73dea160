"""Pipeline stages that turn raw documents into training tokens, and a sequential runner.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
process texts without truncation, accept nulls in any column, pass extra columns through regardless
of their names, and return empty output for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyforge.llm import bpe, pii, quality, simhash
from tallyforge.llm.decontamination import find_contamination
from tallyforge.llm.inputs import load_byte_tokenizer, read_corpus_table
from tallyforge.llm.pii_examples import generate_synthetic_examples
from tallyforge.operators.partitioning import repartition_small_scan
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.sources.versioned import VersionedTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the row in ``document`` to avoid column collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the rows selected by ``quality.resample_by_labels``, unchanged.

    Null and empty texts have a neutral weight, and duplicate rows are kept or dropped together.
    All rows are kept if either label class is missing.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    resampled = quality.resample_by_labels(_nest_document(docs), labels)
    return resampled.filter("selected").select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, unchanged.

    Null and empty texts form one group, as do exact duplicates.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage, leaving the rest unchanged.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    flagged = find_contamination(
        _nest_document(docs), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select("document.*")


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII in every row, preserving duplicate rows and null texts.

    ``n_chars`` is recomputed for texts that change.
    """
    masked = pii.mask_pii(
        _nest_document(docs), pii.Tagger.fit(generate_synthetic_examples(docs))
    )
    text, document = col("text"), col("document")
    n_chars = when(text != document.text, length(text)).otherwise(document.n_chars)
    updated_document = document.withField("text", text).withField("n_chars", n_chars)
    return masked.select(updated_document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, replacing any columns with those names.

    Token ids are verified by decoding them. Null and empty texts have no tokens, and duplicate rows
    are preserved.
    """
    return bpe.encode(docs, load_byte_tokenizer(), verify=True)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table, checkpointing after each one.

    Checkpoints are written to ``work_dir``, which defaults to a new shared scratch directory.
    Rerunning with the same ``work_dir`` resumes after the last completed stage.
    """
    work_dir = work_dir or allocate_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, 1):
        checkpoint = VersionedTable(spark, f"{work_dir}/{stage_number}-{name}")
        if not checkpoint.exists():
            checkpoint.write(stage(spark, repartition_small_scan(docs), data_dir))
        docs = checkpoint.read()
    return docs
