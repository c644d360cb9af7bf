"""Flatten, classify, deduplicate and search notices from landed records."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.dates import parse_publication_date
from tenderlake.functions.money import parse_finite_number
from tenderlake.functions.sectors import SECTOR_STEMS, classify_sector
from tenderlake.functions.text import is_non_empty
from tenderlake.operators.versions import latest_per_key, make_version
from tenderlake.schemas import DIRECT_PURCHASE, KEY, NOTICE_FIELDS, VALUE

LANDING_ORDER = ("collected_at", "record_id")


def flatten(records: DataFrame) -> DataFrame:
    """Flatten each landed record into `collected_at`, `record_id` and the 13 notice fields."""
    fields = [f"{field.landed_path} AS {field.name}" for field in NOTICE_FIELDS]
    flattened = records.selectExpr(*LANDING_ORDER, *fields)
    return flattened.withColumn(VALUE, parse_finite_number(F.col(VALUE)))


def get_notice_versions(records: DataFrame) -> DataFrame:
    """Return all notice versions: the flattened records that have a control number."""
    return flatten(records).where(is_non_empty(KEY))


def with_sector(
    df: DataFrame, stems: Mapping[str, Sequence[str]] = SECTOR_STEMS
) -> DataFrame:
    """Add `ramo_mei`, the sector classified from the full description."""
    lowercased = df.withColumn("_lowered", F.lower("objeto_compra"))
    return lowercased.withColumn("ramo_mei", classify_sector("_lowered", stems)).drop(
        "_lowered"
    )


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add `data_coleta`, a processing timestamp shared by all rows of a write."""
    return df.withColumn("data_coleta", F.current_timestamp())


def with_landing_version(df: DataFrame) -> DataFrame:
    """Add a `version` derived from the landed record's `collected_at` and `record_id`."""
    return df.withColumn("version", make_version(*LANDING_ORDER, F.lit(0)))


def get_current_notices(records: DataFrame) -> DataFrame:
    """Return the latest record for each control number, with its sector and `version`.

    Fields are never merged across versions. Any function that accepts current notices also
    accepts the Silver table.
    """
    return with_sector(
        with_landing_version(
            latest_per_key(get_notice_versions(records), [KEY], LANDING_ORDER)
        )
    )


def get_current_facts(records: DataFrame) -> DataFrame:
    """Like `get_current_notices`, but drop the description to keep it out of the shuffle."""
    classified = with_sector(get_notice_versions(records)).drop("objeto_compra")
    return with_landing_version(latest_per_key(classified, [KEY], LANDING_ORDER))


def get_current_notices_where(records: DataFrame, condition: Column) -> DataFrame:
    """Return the current notices whose flattened fields satisfy `condition`.

    One scan reads the matching versions with predicate pushdown. A newer non-matching version
    must still supersede them, so a second scan reads only the key and ordering columns of all
    versions.
    """
    all_versions = get_notice_versions(records)
    order = (*LANDING_ORDER, "is_match")
    matches = all_versions.where(condition).withColumn("is_match", F.lit(True))
    candidates = matches.unionByName(
        all_versions.select(KEY, *LANDING_ORDER), allowMissingColumns=True
    )
    return with_sector(
        latest_per_key(candidates, [KEY], order).where("is_match").drop("is_match")
    )


def filter_dated_notices(notices: DataFrame) -> DataFrame:
    """Add `publication_day` and keep only notices with a valid publication date."""
    with_day = notices.withColumn("publication_day", parse_publication_date())
    return with_day.where(F.col("publication_day").isNotNull())


def search(
    records: DataFrame,
    data_inicial: date | None = None,
    data_final: date | None = None,
    modalidade: int = DIRECT_PURCHASE,
    uf: str | None = None,
) -> DataFrame:
    """Return current notices for one procurement method, published in an inclusive date range.

    `uf` is upper-cased and compared exactly. Omitting it or either date skips that filter.
    """
    condition = F.col("modalidade_id") == modalidade
    # Plain string comparisons are pushed down to the scan. Strings that start with a valid date
    # sort in date order.
    published = F.col("data_publicacao")
    if data_inicial:
        condition &= published >= str(data_inicial)
    if data_final:
        condition &= (published < str(data_final)) | published.startswith(
            str(data_final)
        )
    if data_inicial or data_final:
        condition &= parse_publication_date().isNotNull()
    if uf:
        condition &= F.col("uf") == uf.upper()
    return get_current_notices_where(records, condition)
