"""MongoDB sink that mirrors tables for downstream dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenderlake.sinks.encoding import json_safe


def upsert_documents(
    df: DataFrame,
    keys: Sequence[str],
    database: str,
    collection: str,
    nest_json: bool = False,
) -> None:
    """Upsert each row as a document, updating the fields of any document that matches on `keys`.

    Timestamps are written as strings. Each task writes its rows through the MongoDB Spark
    connector, which must be on the classpath with `spark.mongodb.write.connection.uri` set.
    The collection should have a unique index on the keys. With `nest_json`, the connector stores
    strings that contain a JSON object as nested documents.
    """
    writer = (
        df.select(*map(json_safe, df.schema)).write.format("mongodb").mode("append")
    )
    writer.save(
        database=database,
        collection=collection,
        idFieldList=",".join(keys),
        operationType="update",
        upsertDocument=True,
        convertJson="objectOrArrayOnly" if nest_json else "false",
    )
