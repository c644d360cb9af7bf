"""Reports for evaluating and tuning sector classification rules. All take current notices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.json_values import json_literal
from tenderlake.functions.money import sum_values, round_to_cents
from tenderlake.functions.sectors import DEFAULT_SECTOR, SECTOR_STEMS
from tenderlake.functions.text import escape_regex, words
from tenderlake.operators.rules import classify_by_rules
from tenderlake.operators.versions import latest_per_key
from tenderlake.schemas import KEY, VALUE


def audit_stems(notices: DataFrame) -> DataFrame:
    """Count the total, mid-word, overruled and decisive matches of each built-in stem."""
    stems = json_literal(
        [
            {
                "stem": stem,
                "sector": sector,
                "word_start": r"(?:\A|\P{L})" + escape_regex(stem),
            }
            for sector, sector_stems in SECTOR_STEMS.items()
            for stem in sector_stems
        ],
        "array<struct<stem: string, sector: string, word_start: string>>",
    )
    sector_hit_count = F.size(
        F.filter("hits", lambda hit: hit["sector"] == F.col("ramo_mei"))
    )
    hits = (
        notices.select("ramo_mei", F.lower("objeto_compra").alias("text"))
        .withColumn(
            "hits", F.filter(stems, lambda entry: F.contains("text", entry["stem"]))
        )
        .withColumn("winning_hits", sector_hit_count)
        .select("ramo_mei", "text", "winning_hits", F.inline_outer("hits"))
        .where(F.col("stem").isNotNull())
        .withColumn("starts_word", F.rlike("text", "word_start"))
    )
    # Add a placeholder row per stem so that stems with no matches are also reported.
    all_stems = notices.sparkSession.range(1).select(F.inline(stems))
    is_assigned_sector = F.col("sector") == F.col("ramo_mei")
    audit = (
        hits.unionByName(all_stems, allowMissingColumns=True)
        .groupBy("stem", "sector")
        .agg(
            F.count("ramo_mei").alias("hit_count"),
            F.count_if(~F.col("starts_word")).alias("inside_word_count"),
            F.count_if(~is_assigned_sector).alias("overruled_count"),
            F.count_if(is_assigned_sector & (F.col("winning_hits") == 1)).alias(
                "decisive_count"
            ),
        )
    )
    return audit.withColumnRenamed("sector", "ramo_mei")


def get_latest_reviewed_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `ramo_revisado` and its `reviewed_at` for each control number."""
    labeled_reviews = reviews.where(F.col("ramo_revisado").isNotNull())
    return latest_per_key(labeled_reviews, [KEY], ["reviewed_at", "review_id"]).drop(
        "review_id"
    )


def rule_accuracy(notices: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the confusion matrix of manual labels against keyword-predicted sectors.

    On the diagonal, `share_of_reviewed` is the recall and `share_of_predicted` is the precision.
    """
    confusion_matrix = (
        notices.join(get_latest_reviewed_labels(reviews), KEY)
        .groupBy("ramo_revisado", "ramo_mei")
        .agg(F.count("*").alias("notice_count"))
    )
    return confusion_matrix.withColumns(
        {
            share_column: F.col("notice_count")
            / F.sum("notice_count").over(Window.partitionBy(label_column))
            for share_column, label_column in (
                ("share_of_reviewed", "ramo_revisado"),
                ("share_of_predicted", "ramo_mei"),
            )
        }
    )


def reclassification_impact(
    notices: DataFrame, rules: DataFrame, rule_set: str
) -> DataFrame:
    """Aggregate notice count and value by state, current sector and new sector under `rule_set`."""
    return (
        classify_by_rules(notices, rules, rule_set)
        .withColumnsRenamed({"ramo_mei": "old_sector", "rule_label": "new_sector"})
        .groupBy("uf", "old_sector", "new_sector")
        .agg(
            F.count("*").alias("total_contratacoes"),
            round_to_cents(sum_values(VALUE)).alias("valor_total"),
        )
    )


def unclassified_terms(
    notices: DataFrame,
    min_notices: int = 5,
    min_share: float = 0.5,
    min_letters: int = 4,
) -> DataFrame:
    """Find candidate keywords: terms that occur mostly in unclassified notices."""
    terms = F.array_distinct(words(F.col("objeto_compra"), min_letters))
    return (
        notices.select("ramo_mei", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("notice_count"),
            F.count_if(F.col("ramo_mei") == DEFAULT_SECTOR).alias("outros_count"),
        )
        .withColumn("outros_share", F.col("outros_count") / F.col("notice_count"))
        .where(
            (F.col("outros_count") >= min_notices)
            & (F.col("outros_share") >= min_share)
        )
    )
