"""URL allowlist and blocklist filtering with host and path rules, looked up by hash prefix.

Each URL is expanded into candidate expressions, each a host suffix plus a path prefix. Candidates
are joined to the rules on the first four bytes of their SHA-256 digest, and each match is then
verified against the full digest. The cost per URL does not grow with the number of rules. Only
built-in Spark functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import private_name, sanitize_text
from tenderlake.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAGE = private_name("page")
_WINNER = private_name("winner")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add each page's `host`, `path`, highest-precedence matching `rule` and `verdict`.

    `rules` has the columns verdict, host and path. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer
    host, then to the block rule. If no rule matches, `rule` is null and the verdict is `default`.

    The host follows the first `://` and is lowercased (ASCII only). A URL that is null or has no
    `://` has an empty host and path and matches no rule. A rule with a null path matches every
    path; rules with no host or an unknown verdict are ignored. Ids are only used as a salt to
    distribute frequent URLs across tasks, and may be null or duplicated.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix has 1 to 7 bytes")
    url = sanitize_text(url_col)
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    page_key = F.struct(
        F.xxhash64(id_col).alias("spread"), host.alias("host"), path.alias("path")
    )
    parsed = pages.withColumn(_PAGE, page_key)

    index = materialize_as_table(_build_rule_index(rules, prefix_bytes))
    candidates = _hash_url_expressions(parsed.select(_PAGE), index).withColumn(
        "prefix", _digest_prefix(F.col("digest"), prefix_bytes)
    )
    # Digests have equal length, so this tests equality. With "=", it would be added to the join key.
    is_full_match = F.startswith("digest", "rule_digest")
    best_matches = (
        lookup_join(
            candidates, index.select("prefix", "rule_digest", "precedence"), ["prefix"]
        )
        .where(is_full_match)
        .groupBy(_PAGE)
        .agg(F.max("precedence").alias(_WINNER))
    )
    output_cols = {
        "host": F.col(_PAGE).host,
        "path": F.col(_PAGE).path,
        "rule": F.col(_WINNER).rule,
        "verdict": F.coalesce(F.col(_WINNER).verdict, F.lit(default)),
    }
    return (
        parsed.join(best_matches, _PAGE, "left")
        .withColumns(output_cols)
        .drop(_PAGE, _WINNER)
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return the digest, precedence, label count and path length of each distinct host and path."""
    deduplicated = (
        rules.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(
            _lower_ascii(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )
    rule = F.concat("host", "path")
    digest = _url_digest(F.col("host"), F.col("path"))
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    return deduplicated.select(
        _digest_prefix(digest, prefix_bytes).alias("prefix"),
        digest.alias("rule_digest"),
        precedence.alias("precedence"),
        _label_count(F.col("host")).alias("labels"),
        F.length("path").alias("path_length"),
    )


def _hash_url_expressions(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Hash each page's host suffixes and path prefixes, only at the sizes that occur in rules.

    The number of distinct label counts and path lengths is bounded by the longest rule's length.
    """
    sizes = index.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes
    )
    host, path = F.col(_PAGE).host, F.col(_PAGE).path
    host_suffix = F.call_function("substring_index", host, F.lit("."), -F.col("labels"))
    return (
        pages.withColumn("labels", F.explode(label_counts))
        .where(F.col("labels") <= _label_count(host))
        .withColumn("length", F.explode(path_lengths))
        .where(F.col("length") <= F.length(path))
        .select(_PAGE, _url_digest(host_suffix, F.left(path, "length")).alias("digest"))
    )


def _url_digest(host: Column, path: Column) -> Column:
    # A host cannot contain "?", so it is an unambiguous delimiter.
    return F.sha2(F.concat(host, F.lit("?"), path), 256)


def _digest_prefix(digest: Column, num_bytes: int) -> Column:
    return F.conv(F.substring(digest, 1, 2 * num_bytes), 16, 10).cast("bigint")


def _label_count(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
