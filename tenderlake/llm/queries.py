"""Report queries that run each operator with default settings on the full corpus in `data_dir`."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import pii_patterns, secret_scan
from tenderlake.llm.batches import sanitize_text
from tenderlake.llm.compression_bands import fit_bands
from tenderlake.llm.decontamination import find_contamination, split_benchmark_passages
from tenderlake.llm.near_duplicates import near_duplicate_classes
from tenderlake.llm.packing import pack_documents
from tenderlake.llm.pii import find_pii, fit_pii_model
from tenderlake.llm.pii_examples import generate_annotated_examples
from tenderlake.llm.quality_classifier import (
    fit_quality_classifier,
    is_held_out,
    score_quality,
)
from tenderlake.llm.quality_rules import apply_quality_rules
from tenderlake.llm.secret_samples import generate_labelled_tokens
from tenderlake.llm.sharding import assign_shards
from tenderlake.llm.spans import format_spans, filter_spans_by_kind
from tenderlake.llm.substring_dedup import remove_repeated_passages
from tenderlake.llm.tables import read_corpus_table
from tenderlake.llm.tokens import Vocabulary
from tenderlake.llm.url_filter import ALLOW, BLOCK, judge_urls, build_rule_table

SQL_FOLDER = Path(__file__).parent / "sql"

NUM_SHARDS = 24
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of matching benchmark items and its closest match.

    An item matches if the document contains it or quotes a long passage from it.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    items = split_benchmark_passages(read_corpus_table(spark, data_dir, "benchmark"))
    closest_match = F.get("matches", 0)
    return find_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        closest_match.item_id.alias("closest_item"),
        closest_match.distance.alias("edit_distance"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(generate_labelled_tokens(docs))
    return _build_span_report(
        secret_scan.find_secrets(docs, model), secret_scan.PATTERN_KINDS
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and stratified by source.

    `size` includes eight bytes of record framing. Changing the shard count reassigns all rows, so
    `grown_shard` is always null.
    """
    text = sanitize_text("text").cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        records, NUM_SHARDS, identity_cols=("doc_id", "text_crc32", "size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging all but the first in each cluster."""
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence, sequence length and offset for each document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, Vocabulary.load())


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of PII in each document without exposing the values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_pii_model(generate_annotated_examples(docs))
    return _build_span_report(find_pii(docs, model), pii_patterns.PATTERN_KINDS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the longest matching rule in `URL_RULES` for each page. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = judge_urls(pages, build_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted quality, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out("doc_id")
    )
    scored = score_quality(docs, fit_quality_classifier(docs, train_labels))
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, compression ratio and filter result.

    The compression ratio bands are fitted to the corpus.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, fit_bands(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "ratio",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text("text"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _build_span_report(
    findings: DataFrame, pattern_kinds: tuple[str, ...]
) -> DataFrame:
    """Report counts and a digest of the model-independent pattern spans, and list all spans."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
        )

    digest = F.sha2(
        format_spans(filter_spans_by_kind(spans, *pattern_kinds)), 256
    ).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        digest,
        format_spans(spans).alias("spans"),
    )
