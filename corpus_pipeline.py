"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the `documents` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import private_name
from tenderlake.llm.decontamination import drop_contaminated, split_benchmark_passages
from tenderlake.llm.near_duplicates import drop_near_duplicates
from tenderlake.llm.packing import pack_documents
from tenderlake.llm.pii import fit_pii_model, redact_pii
from tenderlake.llm.pii_examples import generate_annotated_examples
from tenderlake.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    is_held_out,
)
from tenderlake.llm.tables import read_corpus_table
from tenderlake.llm.tokens import Vocabulary
from tenderlake.sinks.files import AtomicFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. No-op without labels."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(
        ~is_held_out("doc_id")
    )
    return drop_low_quality(docs, fit_quality_classifier(docs, train_labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item or a long excerpt of one, even if edited."""
    return drop_contaminated(
        docs, split_benchmark_passages(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changed."""
    original_col = private_name("original")
    model = fit_pii_model(generate_annotated_examples(docs))
    redacted_df = redact_pii(docs.withColumn(original_col, F.col("text")), model)
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document chunk."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write each stage's output to its own directory, skipping completed stages."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the results; name it again to resume a run"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    output_dir = AtomicFolder(spark, args.output)
    docs = read_corpus_table(spark, args.data_dir, "documents")
    for name, stage in STAGES:
        if name not in output_dir.names():
            with output_dir.draft() as staging_path:
                stage(spark, docs, args.data_dir).write.parquet(staging_path)
                output_dir.publish(staging_path, name)
        docs = spark.read.parquet(f"{output_dir.path}/{name}")


if __name__ == "__main__":
    main()
