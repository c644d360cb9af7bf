"""Queries that apply user-defined sector rules and evaluate the built-in rules."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.rules import classify_by_rules
from tenderlake.queries.inputs import read_notices
from tenderlake.reports import sectors
from tenderlake.schemas import KEY
from tenderlake.sources.tables import read_table


def classify_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each notice under every user-defined rule set."""
    rules = read_table(spark, data_dir, "sector_rules")
    classified = classify_by_rules(read_notices(spark, data_dir), rules)
    return classified.select(KEY, "rule_set", "rule_label", "rule_id")


def keyword_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each built-in stem matches, is a false positive and determines the sector."""
    return sectors.audit_stems(read_notices(spark, data_dir))


def sector_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate keyword-based sector classification against manual labels."""
    reviews = read_table(spark, data_dir, "sector_reviews")
    return sectors.rule_accuracy(read_notices(spark, data_dir), reviews)


def reclassification_impact(
    spark: SparkSession, data_dir: str, rule_set: str = "estrito"
) -> DataFrame:
    """Report the sector changes that applying `rule_set` would cause in each state."""
    rules = read_table(spark, data_dir, "sector_rules")
    return sectors.reclassification_impact(
        read_notices(spark, data_dir), rules, rule_set
    )


def unclassified_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that are characteristic of unclassified notices."""
    return sectors.unclassified_terms(read_notices(spark, data_dir))
