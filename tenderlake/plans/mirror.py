"""Incrementally replicate a layer to a document database."""

from tenderlake.lake import BRONZE, Lake
from tenderlake.sinks.document_store import upsert_documents
from tenderlake.sinks.files import AtomicFolder


def mirror_table(lake: Lake, table_name: str, database: str) -> None:
    """Upsert the rows changed since the last sync into the collection named `table_name`."""
    table = lake.layers()[table_name]
    checkpoints = AtomicFolder(
        lake.spark, lake.position(f"mirror/{database}/{table_name}")
    )
    last_checkpoint = max(
        (int(checkpoint) for checkpoint in checkpoints.names() if checkpoint.isdigit()),
        default=0,
    )
    changed_rows, checkpoint = table.changed_since(last_checkpoint)
    if checkpoint > last_checkpoint:
        upsert_documents(
            changed_rows,
            table.keys,
            database,
            table_name,
            nest_json=table_name == BRONZE,
        )
        checkpoints.remember(str(checkpoint), "")
