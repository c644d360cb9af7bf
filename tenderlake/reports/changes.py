"""Reports on the inserts and updates that upserts apply, or would apply, to stored notices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.dates import utc_day
from tenderlake.operators.merge import compare_with_stored
from tenderlake.operators.notices import LANDING_ORDER, get_notice_versions
from tenderlake.operators.ordered import (
    with_running_aggregates,
    running_max,
    slice_hot_groups,
)
from tenderlake.schemas import FLAT_NOTICE, KEY, VALUE
from tenderlake.sources.messages import decode_raw, latest_valid_messages
from tenderlake.sources.records import filter_accepted, decode_documents

_CONTENT_COLUMNS = [name for name in FLAT_NOTICE.names if name != KEY]


def find_new_notices(messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the latest version and `first_seen` of notices in raw `messages` but not in Bronze."""
    incoming = (
        filter_accepted(decode_raw(messages))
        .groupBy(KEY)
        .agg(
            F.max_by(F.struct(*_CONTENT_COLUMNS), "version").alias("last"),
            F.min("msg_time").alias("first_seen"),
        )
    )
    return incoming.join(documents, KEY, "left_anti").select(
        KEY, "last.*", "first_seen"
    )


def find_changed_notices(messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Find Bronze documents that differ from their latest raw message and list changed fields."""
    incoming = latest_valid_messages(decode_raw(messages)).select(*FLAT_NOTICE.names)
    stored = decode_documents(documents).select(*FLAT_NOTICE.names)
    return (
        compare_with_stored(incoming, stored, [KEY])
        .where(F.col("stored").isNotNull() & (F.size("changed_fields") > 0))
        .select(
            KEY,
            F.array_join("changed_fields", ",").alias("changed_fields"),
            F.col("stored.situacao_nome").alias("old_situacao"),
            F.col("situacao_nome").alias("new_situacao"),
            F.col(f"stored.{VALUE}").alias("old_valor"),
            F.col(VALUE).alias("new_valor"),
        )
    )


def daily_upsert_outcomes(records: DataFrame) -> DataFrame:
    """Count inserts, updates and no-ops per collection day, as if upserting rows in order."""
    observation = F.struct(*LANDING_ORDER, F.struct(*_CONTENT_COLUMNS).alias("content"))
    versions = get_notice_versions(records).select(
        KEY, *LANDING_ORDER, observation.alias("sighting")
    )
    with_previous = with_running_aggregates(
        slice_hot_groups(versions, [KEY], LANDING_ORDER),
        [KEY],
        LANDING_ORDER,
        previous=running_max(F.col("sighting")),
    )
    has_previous = F.col("previous").isNotNull()
    is_unchanged = F.col("sighting.content").eqNullSafe(F.col("previous.content"))
    daily_counts = with_previous.groupBy(
        utc_day("collected_at").alias("collection_day")
    ).agg(
        F.count_if(~has_previous).alias("inseridos"),
        F.count_if(has_previous & ~is_unchanged).alias("atualizados"),
        F.count_if(is_unchanged).alias("inalterados"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("collection_day")
    return daily_counts.withColumn(
        "total_documentos", F.sum("inseridos").over(cumulative_window)
    )
