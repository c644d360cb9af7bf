"""Sector classification trained on manually reviewed labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize, materialize_as_table
from tenderlake.functions.dates import utc_midnight
from tenderlake.functions.sectors import DEFAULT_SECTOR
from tenderlake.models.features import normalized_words
from tenderlake.operators.joins import lookup_join
from tenderlake.reports.sectors import get_latest_reviewed_labels
from tenderlake.schemas import KEY

# Bias token added to every description, so that those without words can still be scored.
_ANY_TEXT = "*"
# Weights are fixed-point integers, so that their sum does not depend on word order.
_WEIGHT_SCALE = 10**9


def predict_sectors(
    notices: DataFrame, reviews: DataFrame, test_from: date
) -> DataFrame:
    """Predict `ramo_previsto` for every notice from the words of its description.

    Trains complement naive Bayes (Rennie et al., 2003) on labels reviewed before `test_from`.
    Training only counts words, so it is non-iterative and independent of row order. The counts
    are stored in a table, so the full training vocabulary is used regardless of its size.
    Later labels are held out; `data_role` is `train`, `test` or `unlabelled`.
    """
    role = (
        F.when(F.col("ramo_revisado").isNull(), "unlabelled")
        .when(F.col("reviewed_at") < utc_midnight(test_from), "train")
        .otherwise("test")
    )
    output_cols = (KEY, "data_role", "ramo_revisado", "ramo_mei")
    words = F.array_append(
        F.array_distinct(normalized_words(F.col("objeto_compra"))), _ANY_TEXT
    )
    labelled = notices.join(
        get_latest_reviewed_labels(reviews), KEY, "left"
    ).withColumn("data_role", role)
    examples = materialize(labelled.select(*output_cols, words.alias("words")))
    occurrences = examples.select(*output_cols, F.explode("words").alias("word"))
    train = occurrences.where(F.col("data_role") == "train")
    # One row per label, most frequent first.
    label_stats = (
        train.groupBy("ramo_revisado")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("word") == _ANY_TEXT).alias("notices"),
        )
        .orderBy(F.desc("notices"), "ramo_revisado")
        .collect()
    )
    if not label_stats:
        return examples.select(
            *output_cols, F.lit(DEFAULT_SECTOR).alias("ramo_previsto")
        )

    word_count_by_label = {row.ramo_revisado: row.uses for row in label_stats}
    scores = F.array(*[F.sum(F.col("weights")[i]) for i in range(len(label_stats))])
    best_position = F.array_position(scores, F.array_max(scores)).cast("int")
    return (
        lookup_join(
            occurrences, _compute_word_weights(train, word_count_by_label), ["word"]
        )
        .groupBy(*output_cols)
        .agg(
            F.element_at(F.lit(list(word_count_by_label)), best_position).alias(
                "ramo_previsto"
            )
        )
    )


def _compute_word_weights(
    train: DataFrame, word_count_by_label: dict[str, int]
) -> DataFrame:
    """Compute each word's negative log-likelihood under the complement of each label."""
    by_label = [
        F.count_if(F.col("ramo_revisado") != label) for label in word_count_by_label
    ]
    counts = materialize_as_table(
        train.groupBy("word").agg(F.array(*by_label).alias("elsewhere"))
    )
    smoothed_total = sum(word_count_by_label.values()) + counts.count()

    def compute_weight(label_index: int, label_word_count: int) -> Column:
        probability = (F.col("elsewhere")[label_index] + 1) / (
            smoothed_total - label_word_count
        )
        return (-F.log(probability) * _WEIGHT_SCALE).cast("bigint")

    weights = [
        compute_weight(*entry) for entry in enumerate(word_count_by_label.values())
    ]
    return counts.select("word", F.array(*weights).alias("weights"))
