"""Read input tables stored as `NAME.parquet` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake import schemas

TABLE_SCHEMAS = {
    "raw_notices": schemas.LANDED_RECORD,
    "api_pages": schemas.LANDED_PAGE,
    "run_requests": schemas.RUN_REQUEST,
    "bronze_docs": schemas.DOCUMENT,
    "raw_messages": schemas.TOPIC_MESSAGE,
    "transformed_messages": schemas.TOPIC_MESSAGE,
    "dead_letters": schemas.DEAD_LETTER,
    "sector_reviews": schemas.SECTOR_REVIEW,
    "sector_rules": schemas.SECTOR_RULE,
    "alert_subscriptions": schemas.SUBSCRIPTION,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing optional columns are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream that also picks up newly added files."""
    # The file source requires a directory or glob; braces turn a single file path into a glob.
    path_glob = table_path(data_dir, "{" + name + "}")
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(path_glob)
    )
