"""Silver: one flat, classified row per notice, from raw messages, landed records or Bronze."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import (
    cached,
    packed,
    run_concurrently,
    repartition_small_scan,
)
from tenderlake.functions.text import is_non_empty
from tenderlake.lake import SILVER, Lake
from tenderlake.operators.notices import (
    get_current_notices,
    with_processing_time,
    with_sector,
)
from tenderlake.operators.rules import classify_by_rules
from tenderlake.operators.versions import latest_per_key, make_version
from tenderlake.plans.receipts import Receipt
from tenderlake.schemas import KEY, LANDED_RECORD, require_schema
from tenderlake.sinks.encoding import encode_silver_rows
from tenderlake.sinks.log import new_label
from tenderlake.sources.layouts import RAW_LAYOUT, Layout
from tenderlake.sources.messages import decode_raw_values, message_version
from tenderlake.sources.records import (
    filter_accepted,
    decode_documents,
    filter_rejected,
)
from tenderlake.streaming.drain import MicroBatch
from tenderlake.streaming.stages import DeadLetterConfig, Stage

STAGE = "silver"
ACTIVE_RULE_SET = "in force"


@dataclass(frozen=True)
class Feed:
    """A source of raw messages. Each `name` has its own checkpoint.

    If two messages for a notice have the same timestamp, the higher `precedence` breaks the tie.
    """

    name: str | None = None
    layout: Layout = RAW_LAYOUT
    precedence: int = 0


def run_silver(
    lake: Lake,
    messages: DataFrame | None = None,
    feed: Feed = Feed(),
    *,
    parking: DeadLetterConfig | None = None,
) -> Receipt:
    """Drain the raw topic, or the `messages` stream, into Silver.

    Each batch upserts and then publishes its latest valid message per control number.
    Versions are stored with the rows and propagated to Gold, so the result is independent of
    batch boundaries, batch order and redeliveries.
    """
    stage = Stage(lake, STAGE, feed.layout, feed.name, parking)

    def with_versions(batch: MicroBatch) -> DataFrame:
        return batch.rows.withColumn("version", message_version(feed.precedence))

    def transform_batch(batch: MicroBatch) -> None:
        decoded = decode_raw_values(
            repartition_small_scan(batch.rows), layout=feed.layout
        )
        with stage.valid_messages(decoded, batch.label) as valid_messages:
            lake.silver.upsert(
                build_silver_rows(
                    lake, latest_per_key(valid_messages, [KEY], ["version"])
                ),
                batch.label,
            )
        upserted_rows = lake.silver.written_by(batch.label)
        lake.transformed_topic.publish(encode_silver_rows(upserted_rows), batch.label)

    stream = lake.raw_topic.stream(lake.batch_limit) if messages is None else messages
    labels = stage.run(stream, transform_batch, with_versions)
    return Receipt({SILVER: partial(lake.silver.upserted, *labels)})


def load_landed_records(
    lake: Lake, records: DataFrame, publish: bool = False
) -> Receipt:
    """Upsert current notices from landed `records` into Silver and quarantine keyless records.

    If `publish` is true, the notices are also sent to the transformed topic for the next Gold run.
    Raises `SchemaMismatch` if the records do not match the expected schema.
    """
    require_schema(records.schema, LANDED_RECORD)
    label = new_label()
    keyless_records = (
        records.where(~is_non_empty(KEY))
        .distinct()
        .withColumn("reason", F.lit("missing_key"))
    )
    run_concurrently(
        lake.spark,
        [
            lambda: lake.quarantined_records.upsert(keyless_records),
            lambda: lake.silver.upsert(
                build_silver_rows(lake, get_current_notices(records)), label
            ),
        ],
    )
    if publish:
        lake.transformed_topic.publish(
            encode_silver_rows(lake.silver.written_by(label)), label
        )
    return Receipt({SILVER: partial(lake.silver.upserted, label)})


def rebuild_silver(
    lake: Lake, documents: DataFrame | None = None, layout: Layout = RAW_LAYOUT
) -> None:
    """Fully rebuild Silver from Bronze, or from a backup of its `documents`.

    Use this to recover when Silver or the raw topic is lost. Gold is not modified; use
    `roll_out_rules` to apply a sector rule change to both layers.
    """
    documents = lake.bronze.read() if documents is None else documents
    rejected_doc = F.when(F.col("reason").isNotNull(), F.col("doc"))
    latest_version = make_version(
        F.array_max(F.map_values("set_at")), F.lit(None), F.lit(None)
    )
    decoded = decode_documents(documents, layout=layout).withColumn("doc", rejected_doc)
    with cached(decoded):
        lake.quarantined_documents.replace(packed(filter_rejected(decoded)))
        lake.silver.replace(
            build_silver_rows(
                lake, filter_accepted(decoded).withColumn("version", latest_version)
            )
        )


def build_silver_rows(lake: Lake, flat_notices: DataFrame) -> DataFrame:
    """Classify flat notices and add the processing timestamp for the Silver table."""
    return with_processing_time(classify_notices(lake, flat_notices))


def classify_notices(lake: Lake, notices: DataFrame) -> DataFrame:
    """Set `ramo_mei` using the lake's active rule set, or the built-in stems if there is none."""
    if not lake.sector_rules.exists():
        return with_sector(notices)
    matched = classify_by_rules(notices, lake.sector_rules.read(), ACTIVE_RULE_SET)
    classified = matched.withColumn("ramo_mei", F.col("rule_label"))
    return classified.drop("rule_set", "rule_label", "rule_id")
