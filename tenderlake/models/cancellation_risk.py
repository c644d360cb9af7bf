"""Scoring new notices by their risk of being revoked or annulled."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize, new_scratch_path
from tenderlake.functions.dates import utc_midnight
from tenderlake.models.features import category_tokens, normalized_words, with_features
from tenderlake.models.fitting import (
    HASH_BITS,
    MAX_ITERATIONS,
    TOLERANCE,
    warn_if_not_converged,
)
from tenderlake.operators.notices import LANDING_ORDER, get_notice_versions
from tenderlake.schemas import AGENCY, CANCELLED_STATUSES, KEY, VALUE

_CATEGORICAL_COLUMNS = ("modalidade_id", AGENCY, "uf")


def score_cancellation_risk(
    records: DataFrame,
    test_from: date,
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each notice's cancellation `risk` from its first version, excluding status fields.

    Trains a logistic regression on records collected before `test_from`, labelled with the outcomes
    known at that time. Notices first seen later have the `data_role` `test`; `cancelled` is the
    latest known outcome.

    Increase `hash_bits` as the number of words and agencies grows, to limit hash collisions. Emits
    a `NotConverged` warning if training does not converge within `max_iterations`.
    """
    order = F.struct(*LANDING_ORDER)
    is_pre_cutoff = F.col("collected_at") < utc_midnight(test_from)
    is_cancelled = F.col("situacao_nome").isin(*CANCELLED_STATUSES).eqNullSafe(True)
    notices = (
        get_notice_versions(records)
        .groupBy(KEY)
        .agg(
            F.when(F.bool_or(is_pre_cutoff), "train")
            .otherwise("test")
            .alias("data_role"),
            F.max_by(is_cancelled, order).alias("cancelled"),
            F.max_by(is_cancelled, F.when(is_pre_cutoff, order))
            .cast("double")
            .alias("label"),
            F.min_by(
                F.struct("objeto_compra", VALUE, *_CATEGORICAL_COLUMNS), order
            ).alias("first"),
        )
        .select("*", "first.*")
    )
    output_cols = (KEY, "data_role", "cancelled")
    examples = materialize(
        with_features(notices, _risk_tokens(), hash_bits).select(
            *output_cols, "label", "features"
        )
    )
    train = examples.where(F.col("data_role") == "train")
    train_size, base_rate = train.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    if base_rate in (0, 1):
        return examples.select(*output_cols, F.lit(base_rate).alias("risk"))

    estimator = LogisticRegression(
        regParam=10 / train_size, standardization=False, tol=TOLERANCE
    )
    fitted_model = estimator.setMaxIter(max_iterations).fit(train)
    warn_if_not_converged(fitted_model)
    model = _save_and_reload(fitted_model, new_scratch_path(records.sparkSession))
    return model.transform(examples).select(
        *output_cols, vector_to_array("probability")[1].alias("risk")
    )


def _save_and_reload(
    model: LogisticRegressionModel, path: str
) -> LogisticRegressionModel:
    """Save the model to `path` and load it back.

    A freshly fitted model keeps a reference to its session, and cannot be serialized to executors
    once that session has observed any metrics.
    """
    model.save(path)
    return LogisticRegressionModel.load(path)


def _risk_tokens() -> Column:
    """Build tokens for words, categories, and each power of two up to the notice's value."""
    log2_value = F.floor(F.log2(F.when(F.col(VALUE) >= 1, F.col(VALUE))))
    value_tokens = F.transform(
        F.sequence(F.lit(0), log2_value), lambda n: F.format_string("2^%d", n)
    )
    return F.concat(
        normalized_words(F.col("objeto_compra")),
        category_tokens(*_CATEGORICAL_COLUMNS),
        F.coalesce(value_tokens, F.lit(["no value"])),
    )
