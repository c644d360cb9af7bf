"""Alerts for suppliers whose saved search matches an open notice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import cached, materialize, repartition_small_scan
from tenderlake.functions.sectors import SECTORS, classify_sector
from tenderlake.lake import Lake
from tenderlake.operators.ordered import join_next_event
from tenderlake.operators.saved_searches import match_searches
from tenderlake.schemas import (
    BIGINT,
    KEY,
    OPEN_STATUS,
    TEXT,
    TIMESTAMP,
    VALUE,
    struct_of,
)
from tenderlake.sinks.keyed_table import KeyedTable
from tenderlake.sources.messages import decode_raw
from tenderlake.sources.records import filter_accepted
from tenderlake.streaming.drain import MicroBatch, drain

ALERT = struct_of(subscription_id=BIGINT, numero_controle=TEXT, matched_at=TIMESTAMP)

_LOCATION_KEYS = ("uf", "municipio_nome")
_MARKET_KEYS = (*_LOCATION_KEYS, "ramo_mei")
_OFFER_COLUMNS = (KEY, *_LOCATION_KEYS, "objeto_compra", VALUE)


def alert_subscribers(
    lake: Lake, messages: DataFrame, subscriptions: DataFrame
) -> KeyedTable:
    """Upsert one alert per subscription and matching notice, with the earliest match time."""
    alerts = lake.table(
        "alerts", struct_of(ALERT, version=BIGINT), "subscription_id", KEY
    )

    def upsert_alerts(batch: MicroBatch) -> None:
        with cached(
            _open_notice_events(repartition_small_scan(batch.rows))
        ) as notice_events:
            matches = _match_offers(notice_events, subscriptions)
            first_matches = _first_active_events(matches, notice_events)
            # The upsert keeps the highest version, so negate the time to keep the earliest match.
            alerts.upsert(
                first_matches.withColumn("version", -F.unix_micros("matched_at")),
                batch.label,
            )

    drain(messages, lake.position("alerts"), upsert_alerts)
    return alerts


def _open_notice_events(messages: DataFrame) -> DataFrame:
    """Return each open-notice message's time and offer, lowercasing location and description."""
    notices = filter_accepted(decode_raw(messages, [*_OFFER_COLUMNS, "situacao_nome"]))
    return notices.where(F.col("situacao_nome") == OPEN_STATUS).select(
        KEY,
        "msg_time",
        VALUE,
        *[F.lower(name).alias(name) for name in (*_LOCATION_KEYS, "objeto_compra")]
    )


def _match_offers(notice_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Match offers to saved searches, deduplicating first so each offer is evaluated once.

    The join keys are state, municipality and sector. A search with no sector filter is exploded
    into one row per sector.
    """
    offers = (
        notice_events.groupBy(*_OFFER_COLUMNS)
        .agg(
            F.min("msg_time").alias("first_seen"), F.max("msg_time").alias("last_seen")
        )
        .withColumn("ramo_mei", classify_sector("objeto_compra"))
    )
    sector_filter = F.col("ramo_desejado")
    searches = subscriptions.withColumns(
        {name: F.lower(name) for name in (*_LOCATION_KEYS, "search_term")}
    ).withColumn(
        "ramo_mei",
        F.explode(
            F.when(sector_filter.isNull(), F.lit(list(SECTORS))).otherwise(
                F.array(sector_filter)
            )
        ),
    )
    output_columns = (
        "subscription_id",
        "active_from",
        "active_to",
        *_OFFER_COLUMNS,
        "first_seen",
    )
    with cached(offers):
        return materialize(
            match_searches(offers, searches, _MARKET_KEYS).select(*output_columns)
        )


def _first_active_events(matches: DataFrame, notice_events: DataFrame) -> DataFrame:
    """Return the earliest match time per subscription and notice.

    A search activated after an offer was first seen uses the offer's next event, provided the
    search is still active at that time.
    """
    activated_later = F.col("active_from") > F.col("first_seen")
    with_next_event = join_next_event(
        matches.where(activated_later).withColumn(
            "micros", F.unix_micros("active_from") - 1
        ),
        notice_events.select(
            *_OFFER_COLUMNS, F.unix_micros("msg_time").alias("micros")
        ),
        _OFFER_COLUMNS,
        "micros",
    ).withColumn("first_seen", F.timestamp_micros("next_event.micros"))
    is_still_active = F.col("active_to").isNull() | (
        F.col("first_seen") < F.col("active_to")
    )
    return (
        matches.where(~activated_later)
        .union(with_next_event.where(is_still_active).select(*matches.columns))
        .groupBy("subscription_id", KEY)
        .agg(F.min("first_seen").alias("matched_at"))
    )
