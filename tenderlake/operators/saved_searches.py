"""Match offers to saved searches without comparing all pairs in high-volume (busy) markets.

Offers have a lower-case `objeto_compra`, a value, and an interval from `first_seen` to `last_seen`.
In a busy market they are indexed by text n-gram, by value and by time. Each search uses the most
selective access path, and the exact predicate is evaluated only on the resulting candidates.
Every access path finds all matching offers, so the choice cannot change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.functions.text import is_non_empty
from tenderlake.operators.joins import lookup_join, salted_join
from tenderlake.operators.skew import get_hot_key_threshold
from tenderlake.schemas import VALUE

_CONDITIONS = ("search_term", "valor_min", "valor_max", "active_from", "active_to")
_NGRAM_LENGTH = 4
# A market is busy if its offer and search counts both exceed this share of the hot key threshold.
_BUSY_SHARE = 0.2
# Values and times are quantized to axes of 2**24 steps. Bucket width grows 4x per level.
_LINE_BITS, _LEVEL_BITS = 24, 2


def match_searches(
    offers: DataFrame, searches: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Join each offer to every search in the same market whose conditions it satisfies.

    `offers` is read more than once, so cache it if it is expensive to compute.
    """
    market_sizes = (
        offers.select(*market_keys, F.lit(True).alias("is_offer"))
        .union(searches.select(*market_keys, F.lit(False)))
        .groupBy(*market_keys)
        .agg(
            F.least(F.count_if("is_offer"), F.count_if(~F.col("is_offer"))).alias(
                "size"
            )
        )
    )
    threshold = _BUSY_SHARE * get_hot_key_threshold(offers.sparkSession)
    busy_markets = materialize_as_table(
        market_sizes.where(F.col("size") > max(threshold, 1)).select(*market_keys)
    )
    if busy_markets.isEmpty():
        return salted_join(offers, searches, market_keys).where(
            _search_match_condition()
        )

    def split_by_market_size(df: DataFrame) -> list[DataFrame]:
        return [
            lookup_join(df, busy_markets, market_keys, how)
            for how in ("left_semi", "left_anti")
        ]

    (busy_offers, other_offers), (busy_searches, other_searches) = split_by_market_size(
        offers
    ), split_by_market_size(searches)
    direct_matches = salted_join(other_offers, other_searches, market_keys).where(
        _search_match_condition()
    )
    return direct_matches.unionByName(
        _match_by_index(busy_offers, busy_searches, market_keys)
    )


def _search_match_condition() -> Column:
    value = F.col(VALUE)
    return (
        (F.col("last_seen") >= F.col("active_from"))
        & (F.col("active_to").isNull() | (F.col("first_seen") < F.col("active_to")))
        & (F.col("valor_min").isNull() | (value >= F.col("valor_min")))
        & (F.col("valor_max").isNull() | (value <= F.col("valor_max")))
        & (
            ~is_non_empty("search_term")
            | F.col("objeto_compra").contains(F.col("search_term"))
        )
    )


def _match_by_index(
    offers: DataFrame, searches: DataFrame, market_keys: Sequence[str]
) -> DataFrame:
    """Match via an inverted index, once per distinct set of search criteria (the `wish` struct)."""
    parallelism = offers.sparkSession.sparkContext.defaultParallelism
    offers = materialize_as_table(
        offers.repartition(parallelism).withColumn(
            "offer", F.monotonically_increasing_id()
        )
    )
    keyed_searches = searches.withColumn("wish", F.struct(*market_keys, *_CONDITIONS))
    criteria = keyed_searches.select("wish", "wish.*").distinct()
    ngram_length = F.least(F.length("search_term"), F.lit(_NGRAM_LENGTH))
    ngram_lengths = (
        criteria.where(is_non_empty("search_term"))
        .agg(F.collect_set(ngram_length))
        .first()[0]
    )

    def explode_keys(df: DataFrame, entries: Column, *columns: str) -> DataFrame:
        exploded = df.withColumn("entry", F.explode(entries))
        return exploded.select(*columns, F.xxhash64(*market_keys, "entry").alias("key"))

    index = materialize_as_table(
        explode_keys(offers, _offer_index_keys(ngram_lengths), "offer")
    )
    access_paths = materialize_as_table(
        explode_keys(
            criteria.withColumn("way", F.explode(_search_access_paths())),
            F.col("way"),
            "wish",
            "way",
        )
    )
    index = lookup_join(
        index,
        materialize_as_table(access_paths.select("key").distinct()),
        ["key"],
        "left_semi",
    )
    cheapest_paths = materialize_as_table(
        salted_join(access_paths, index.groupBy("key").count(), ["key"], "left")
        .groupBy("wish", "way")
        .agg(
            F.zeroifnull(F.sum("count")).alias("cost"),
            F.collect_set("key").alias("keys"),
        )
        .groupBy("wish")
        .agg(F.min_by("keys", "cost").alias("keys"))
        .select("wish", F.explode("keys").alias("key"))
    )
    candidates = (
        lookup_join(index, cheapest_paths, ["key"]).select("offer", "wish").distinct()
    )
    matched = (
        candidates.select("*", "wish.*")
        .join(offers.drop(*market_keys), "offer")
        .where(_search_match_condition())
    )
    matched = materialize_as_table(matched.drop("offer", *market_keys, *_CONDITIONS))
    return salted_join(matched, keyed_searches, ["wish"]).drop("wish")


def _offer_index_keys(ngram_lengths: Sequence[int]) -> Column:
    """Return all index keys of an offer. A null value is indexed as negative infinity."""
    text = F.coalesce("objeto_compra", F.lit(""))
    ngram_arrays = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}})).")) for n in ngram_lengths
    ]
    value = _quantize_value(F.coalesce(VALUE, F.lit(float("-inf"))))
    start = _quantize_time(F.col("first_seen"))
    end = _quantize_time(F.col("last_seen"))
    return F.array_distinct(
        F.concat(
            *[
                F.transform(ngrams, lambda ngram: F.xxhash64(ngram))
                for ngrams in ngram_arrays
            ],
            _range_index_keys("value", value, value),
            _range_index_keys("time", start, end),
        )
    )


def _search_access_paths() -> Column:
    """Return a search's access paths, each an array of index keys.

    Every matching offer is indexed under at least one key of each path.
    """
    term = F.coalesce("search_term", F.lit(""))
    ngrams = F.regexp_extract_all(
        term, F.lit(rf"(?s)(?=(.{{{_NGRAM_LENGTH}}}|\A.+\z)).")
    )
    min_value, max_value = (
        _quantize_value(F.coalesce(bound, F.lit(float(unbounded))))
        for bound, unbounded in (("valor_min", "-inf"), ("valor_max", "inf"))
    )
    start = _quantize_time(F.col("active_from"))
    end = F.when(F.col("active_to").isNull(), 2**_LINE_BITS - 1)
    return F.concat(
        F.transform(F.array_distinct(ngrams), lambda ngram: F.array(F.xxhash64(ngram))),
        F.array(
            _range_probe_keys("value", min_value, max_value),
            _range_probe_keys(
                "time", start, end.otherwise(_quantize_time(F.col("active_to")))
            ),
        ),
    )


def _range_index_keys(axis: str, start: Column, end: Column) -> Column:
    """Return the keys under which a range is indexed."""
    return _range_buckets(axis, start, end, as_wide="within", wider="around")


def _range_probe_keys(axis: str, start: Column, end: Column) -> Column:
    """Return a range's probe keys. Every overlapping indexed range has at least one of them."""
    return _range_buckets(
        axis, start, F.greatest(start, end), as_wide="around", wider="within"
    )


def _range_buckets(
    axis: str, start: Column, end: Column, as_wide: str, wider: str
) -> Column:
    """Return a range's bucket keys at its base level and all coarser levels.

    A range spans about 4 to 16 buckets at its base level. Two overlapping ranges share a bucket
    at the base level of the longer one.
    """
    width_bits = F.length(F.bin(end - start))
    base_level = F.greatest(
        F.floor((width_bits - 3) / _LEVEL_BITS).cast("int") * _LEVEL_BITS, F.lit(0)
    )

    def get_bucket_keys(level: Column, role: str) -> Column:
        bucket_bounds = (
            F.call_function("shiftright", bound, level) for bound in (start, end)
        )
        return F.transform(
            F.sequence(*bucket_bounds),
            lambda n: F.xxhash64(F.lit(axis + role), level, n),
        )

    levels = F.sequence(base_level, F.lit(_LINE_BITS), F.lit(_LEVEL_BITS))
    return F.concat(
        get_bucket_keys(base_level, as_wide),
        F.flatten(F.transform(levels, lambda level: get_bucket_keys(level, wider))),
    )


def _quantize_value(value: Column) -> Column:
    """Quantize a value on a log scale, in steps of about one part in 250,000."""
    return _clamp_to_axis(
        F.signum(value) * F.log1p(F.abs(value)) * 2**18 + 2 ** (_LINE_BITS - 1)
    )


def _quantize_time(timestamp: Column) -> Column:
    """Quantize a timestamp in five-minute steps."""
    return _clamp_to_axis(F.unix_seconds(timestamp) / 300)


def _clamp_to_axis(position: Column) -> Column:
    return F.least(F.greatest(position, F.lit(0)), F.lit(2**_LINE_BITS - 1)).cast("int")
