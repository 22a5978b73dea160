"""Editor activity statistics from XML exports with no declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    nullif,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallyforge.plans.articles import fields
from tallyforge.sources.article_files import read_export_files
from tallyforge.sources.scratch import materialize
from tallyforge.sources.versioned import overwrite_table

# Keep names as strings even if they all look numeric, and stop one malformed ID from altering the rest.
EXPECTED_TYPES = {
    "id": "bigint",
    "title": "string",
    "revision/id": "bigint",
    "revision/timestamp": "timestamp",
    "revision/minor": "string",
    "revision/contributor/id": "bigint",
    "revision/contributor/username": "string",
}


def load_with_inferred_schema(
    spark: SparkSession, exports_path: str, profile_path: str, table_path: str
) -> DataFrame:
    """Write a field profile of the XML exports and a pages table with all discovered fields.

    Returns the stored pages. Malformed files are skipped, and a rerun overwrites both tables.
    """
    exports = read_export_files(spark, exports_path)
    profile = materialize(fields.profile_elements(exports), "export-elements")
    overwrite_table(fields.get_leaf_elements(profile), profile_path)
    return overwrite_table(
        fields.parse_pages_with_inferred_schema(exports, profile, EXPECTED_TYPES),
        table_path,
    )


def _get_nested_field(
    value: Column, data_type: DataType, *field_names: str
) -> tuple[Column, DataType]:
    """Return a nested field and its type: null if not in the schema, the last element if repeated."""
    for name in field_names:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return lit(None).cast("string"), StringType()
        value = value[name]
        data_type = data_type[name].dataType
        if isinstance(data_type, ArrayType):
            value = try_element_at(value, lit(-1))
            data_type = data_type.elementType
    return value, data_type


def _get_typed_value(df: DataFrame, path: str) -> Column:
    """Return the value at ``path`` as its expected type, or null if missing, empty or unparseable."""
    value, data_type = _get_nested_field(struct("*"), df.schema, *path.split("/"))
    if isinstance(data_type, StructType):
        value, data_type = _get_nested_field(value, data_type, fields.VALUE_TAG)
    if not isinstance(data_type, StringType):
        return value
    parse = fields.PARSERS.get(EXPECTED_TYPES[path])
    return parse(value) if parse else nullif(value, lit(""))


def editor_totals(pages: DataFrame) -> DataFrame:
    """Count distinct edits, minor edits and pages per editor ID and name, with first and last edit times.

    Every revision with an ID counts as an edit. Anonymous editors have a null ID or name.
    """
    if "revision" in pages.columns and isinstance(
        pages.schema["revision"].dataType, ArrayType
    ):
        pages = pages.withColumn("revision", explode("revision"))
    minor_flag, _ = _get_nested_field(struct("*"), pages.schema, "revision", "minor")
    edits = pages.select(
        _get_typed_value(pages, "revision/contributor/id").alias("editor_id"),
        _get_typed_value(pages, "revision/contributor/username").alias("username"),
        _get_typed_value(pages, "revision/id").alias("edit"),
        _get_typed_value(pages, "id").alias("page"),
        _get_typed_value(pages, "revision/timestamp").alias("time"),
        minor_flag.isNotNull().alias("is_minor"),
    )
    return (
        edits.filter(col("edit").isNotNull())
        .groupBy("editor_id", "username")
        .agg(
            count_distinct("edit").alias("edits"),
            count_distinct(when(col("is_minor"), col("edit"))).alias("minor_edits"),
            count_distinct("page").alias("pages"),
            F.min("time").alias("first_edit"),
            F.max("time").alias("last_edit"),
        )
    )
