"""Classification by user-defined keyword rules stored as data.

A rule's term is matched literally. Its `match_mode` can require a word boundary (no adjacent
letter or digit) before the term (`word_start`) or on both sides (`word`). Any other mode is a
plain substring match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.functions.json_values import json_literal
from tenderlake.functions.sectors import DEFAULT_SECTOR
from tenderlake.functions.text import is_non_empty, escape_regex
from tenderlake.operators.joins import salted_join

MAX_INLINED_RULES = 500

_WORD_CHARACTERS = r"\p{L}\p{Nd}"
_WORD_START = rf"(?:\A|[^{_WORD_CHARACTERS}])"
_WORD_END = f"(?![{_WORD_CHARACTERS}])"
_PREFIX_LENGTH = 4
_INLINED_RULE = (
    "struct<rule_id: bigint, rule_label: string, term: string, pattern: string>"
)


def classify_by_rules(
    notices: DataFrame,
    rules: DataFrame,
    rule_set: str | None = None,
    max_inlined_rules: int = MAX_INLINED_RULES,
) -> DataFrame:
    """Return one row per notice and `rule_set`, with the first match's `rule_label` and `rule_id`.

    Rules are matched against the lower-cased description in `priority`, then `rule_id` order.
    Unmatched notices get the default sector and a null rule ID. Passing `rule_set` returns only
    that set, even if it has no rules.

    Up to `max_inlined_rules` rules are inlined as a literal to avoid a join. Above that limit, a
    distributed join produces the same result.
    """
    if rule_set is not None:
        placeholder_rule = rules.sparkSession.range(1).select(
            F.lit(rule_set).alias("rule_set")
        )
        rules = rules.where(F.col("rule_set") == rule_set)
        rules = rules.unionByName(placeholder_rule, allowMissingColumns=True)
    mode = F.coalesce("match_mode", F.lit("anywhere"))
    rules = rules.withColumns(
        {
            "term": F.lower("term"),
            "starts_word": mode.isin("word", "word_start"),
            "ends_word": mode == "word",
        }
    )
    lowercased = notices.withColumn("_text", F.lower("objeto_compra"))

    first_rules = rules.orderBy("priority", "rule_id").take(max_inlined_rules + 1)
    if len(first_rules) <= max_inlined_rules:
        matched = _match_inline(lowercased, first_rules)
    else:
        matched = _match_by_join(lowercased, rules)
    return matched.select(
        *notices.columns,
        "rule_set",
        F.coalesce("_winner.rule_label", F.lit(DEFAULT_SECTOR)).alias("rule_label"),
        "_winner.rule_id",
    )


def _match_inline(notices: DataFrame, rules: Sequence[Row]) -> DataFrame:
    rules_by_set = {rule.rule_set: [] for rule in rules}
    for rule in rules:
        if rule.term:
            rules_by_set[rule.rule_set].append(
                rule.asDict() | {"pattern": _build_rule_pattern(rule)}
            )

    def is_match(rule: Column) -> Column:
        # The substring check is much cheaper and rejects nearly all texts before the regex runs.
        return F.contains("_text", rule["term"]) & F.rlike("_text", rule["pattern"])

    first_matches = F.transform_values(
        json_literal(rules_by_set, f"map<string, array<{_INLINED_RULE}>>"),
        lambda _, candidates: F.get(F.filter(candidates, is_match), 0),
    )
    return notices.select("*", F.explode(first_matches).alias("rule_set", "_winner"))


def _build_rule_pattern(rule: Row) -> str:
    start_boundary = _WORD_START if rule.starts_word else ""
    end_boundary = _WORD_END if rule.ends_word else ""
    return start_boundary + escape_regex(rule.term) + end_boundary


def _match_by_join(notices: DataFrame, rules: DataFrame) -> DataFrame:
    """Find candidate rules for each distinct text by joining on its words, then verify them.

    A term's anchor is its longest space-delimited token. Wherever the term occurs, its anchor is
    contained in a single word, so only the vocabulary needs a character-by-character search.
    """
    notices = materialize(notices.withColumn("_digest", F.md5("_text")))
    texts = materialize(notices.select("_digest", "_text").distinct())
    words = texts.select(
        "_digest", F.explode(F.array_distinct(_words("_text"))).alias("word")
    )
    longest_word = F.array_max(
        F.transform(_words("term"), lambda word: F.struct(F.length(word), word))
    )
    anchor = longest_word.cast("struct<size: int, word: string>").word
    terms = rules.where(is_non_empty("term")).withColumn("anchor", anchor)

    anchor_matches = materialize(
        _find_anchor_matches(words.select("word").distinct(), terms)
    )
    candidates = (
        salted_join(
            words.withColumn("word", F.xxhash64("word")), anchor_matches, ["word"]
        )
        .groupBy("_digest")
        .agg(F.collect_set("term").alias("terms"))
    )
    contained_terms = F.filter("terms", lambda term: F.contains("_text", term))
    occurrences = texts.join(candidates, "_digest").withColumn(
        "term", F.explode(contained_terms)
    )
    term_matches = materialize(
        occurrences.select("_digest", "term", _word_boundary_level().alias("bounds"))
    )

    required_level = F.col("starts_word").cast("int") + F.col("ends_word").cast("int")
    first_matches = (
        salted_join(term_matches, terms, ["term"])
        .where(F.col("bounds") >= required_level)
        .groupBy("_digest", "rule_set")
        .agg(F.min(F.struct("priority", "rule_id", "rule_label")).alias("_winner"))
    )
    set_names = rules.agg(F.collect_set("rule_set")).scalar()
    notices_per_set = notices.withColumn("_sets", set_names).withColumn(
        "rule_set", F.explode("_sets")
    )
    return salted_join(notices_per_set, first_matches, ["_digest", "rule_set"], "left")


def _words(column: str) -> Column:
    """Tokenize on spaces, keeping each space as its own token."""
    return F.regexp_extract_all(column, F.lit("[^ ]+| "), 0)


def _find_anchor_matches(vocabulary: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair each `word` hash with every `term` whose anchor the word contains, via a prefix join."""
    prefix = F.substring("anchor", 1, _PREFIX_LENGTH).alias("opening")
    anchors = terms.select("term", "anchor", prefix).distinct()
    max_length, prefix_lengths = anchors.agg(
        F.max(F.length("anchor")), F.collect_set(F.length("opening"))
    ).first()

    substrings = F.regexp_extract_all(
        "word", F.lit(f"(?s)(?=(.{{1,{max_length or 1}}}))."), 1
    )
    prefixes = F.array(
        *[F.substring("excerpt", 1, length) for length in prefix_lengths]
    )
    substring_index = vocabulary.select(
        F.xxhash64("word").alias("word"), F.explode(substrings).alias("excerpt")
    ).withColumn("opening", F.explode(prefixes.cast("array<string>")))
    matches = salted_join(substring_index, anchors, ["opening"]).where(
        F.startswith("excerpt", "anchor")
    )
    return matches.select("word", "term").distinct()


def _word_boundary_level() -> Column:
    """Return 2 if `term` matches a whole word, 1 if it only matches at a word start, else 0."""
    escaped_term = F.regexp_replace("term", r"\p{Punct}", r"\\$0")
    start_pattern = F.concat(F.lit(_WORD_START), escaped_term)
    word_pattern = F.concat(start_pattern, F.lit(_WORD_END))
    return (
        F.when(F.rlike("_text", word_pattern), 2)
        .when(F.rlike("_text", start_pattern), 1)
        .otherwise(0)
    )
