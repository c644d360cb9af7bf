"""Value estimation for notices with no stated value."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.functions.dates import parse_publication_date
from tenderlake.models.features import category_tokens, normalized_words, with_features
from tenderlake.models.fitting import (
    HASH_BITS,
    MAX_ITERATIONS,
    TOLERANCE,
    warn_if_not_converged,
)
from tenderlake.schemas import AGENCY, KEY, VALUE

_CATEGORICAL_COLUMNS = ("modalidade_id", AGENCY, "uf", "municipio_nome")


def estimate_values(
    notices: DataFrame,
    test_from: date,
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each notice's `valor_previsto` from its description, procedure, agency and location.

    Trains a ridge regression on the log of the positive values published before `test_from`.
    Later values are held out; `data_role` is `train`, `test` or `missing`. Predictions are clipped
    to the range of the training values.

    Increase `hash_bits` as the number of words and agencies grows, to limit hash collisions. Emits
    a `NotConverged` warning if training does not converge within `max_iterations`.
    """
    role = (
        F.when(F.col(VALUE).isNull() | (F.col(VALUE) <= 0), "missing")
        .when(parse_publication_date() >= test_from, "test")
        .otherwise("train")
    )
    output_cols = (KEY, "data_role", VALUE)
    tokens = F.concat(
        normalized_words(F.col("objeto_compra")), category_tokens(*_CATEGORICAL_COLUMNS)
    )
    examples = materialize(
        with_features(notices.withColumn("data_role", role), tokens, hash_bits).select(
            *output_cols, "features"
        )
    )
    train = examples.where(F.col("data_role") == "train").withColumn(
        "label", F.log(VALUE)
    )
    train_size, min_value, max_value = train.agg(
        F.count("*"), F.min(VALUE), F.max(VALUE)
    ).first()
    if min_value == max_value:
        return examples.select(
            *output_cols, F.lit(min_value).cast("double").alias("valor_previsto")
        )

    estimator = LinearRegression(
        regParam=10 / train_size, standardization=False, tol=TOLERANCE
    )
    model = estimator.setSolver("l-bfgs").setMaxIter(max_iterations).fit(train)
    warn_if_not_converged(model)
    estimate = F.least(
        F.greatest(F.exp("prediction"), F.lit(min_value)), F.lit(max_value)
    )
    return model.transform(examples).select(
        *output_cols, estimate.alias("valor_previsto")
    )
