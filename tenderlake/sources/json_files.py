"""Read directories of raw JSON record files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tenderlake.execution import repartition_small_scan
from tenderlake.operators.parsing import with_parsed_json
from tenderlake.schemas import ANY_JSON, FLAT_NOTICE
from tenderlake.sources.layouts import RAW_LAYOUT, Layout


def read_record_files(
    spark: SparkSession,
    path: str,
    whole_files: bool = False,
    layout: Layout = RAW_LAYOUT,
) -> DataFrame:
    """Read raw records from UTF-8 files and flatten them to the declared schema.

    Each line holds one record or an array of records; with `whole_files`, each file does. Blank
    lines are skipped. A malformed line becomes a row of nulls with its text in `corrupt_text`.
    """
    raw_text = repartition_small_scan(spark.read.text(path, wholetext=whole_files))
    lines = raw_text.where(F.col("value").rlike(r"[^ \t\r\n]"))
    content = F.col("content")
    record_schema = layout.schema()
    parsed = with_parsed_json(
        lines, F.col("value"), ANY_JSON, "content", layout.allow_nan
    )
    record_arrays = parsed.withColumn(
        "records",
        F.coalesce(
            content.try_cast(ArrayType(record_schema)),
            F.array(content.try_cast(record_schema)),
        ),
    )
    is_corrupt = F.exists("records", F.isnull)
    records = record_arrays.select(
        F.when(is_corrupt, F.col("value")).alias("corrupt_text"),
        F.when(is_corrupt, F.array(F.lit(None)))
        .otherwise(F.col("records"))
        .alias("records"),
    ).withColumn("record", F.explode("records"))
    flattened = records.withColumns(layout.flat_fields(F.col("record")))
    return flattened.select(*FLAT_NOTICE.names, "corrupt_text")
