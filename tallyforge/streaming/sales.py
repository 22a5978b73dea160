"""Sales totals from a stream of delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from tallyforge.functions.numbers import two_decimals
from tallyforge.plans.sales.reports import (
    REPORT_YEARS,
    Years,
    filter_release_window,
    worldwide_sales,
)
from tallyforge.sources.sales_csv import scan_sales_files
from tallyforge.streaming.feeds import create_stream_reader
from tallyforge.streaming.job import StreamJob
from tallyforge.streaming.live_table import TableSpec


def sales_totals(years: Years = REPORT_YEARS) -> StreamJob:
    """Build a job that maintains yearly sales totals per publisher.

    The aggregation state is unrounded, so results do not depend on batch boundaries.
    """

    def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
        return (
            filter_release_window(
                scan_sales_files(create_stream_reader(spark), input_dir), years
            )
            .groupBy("publisher", year("release_date").alias("year"))
            .agg(
                count("*").alias("releases"),
                two_decimals(F.sum("jp_sales")).alias("japan_total"),
                two_decimals(F.sum(worldwide_sales())).alias("global_total"),
            )
        )

    output_schema = "publisher string, year int, releases bigint, japan_total double, global_total double"
    return StreamJob(TableSpec(output_schema, ["publisher", "year"]), read_updates)
