"""Tests for models and approximate aggregates: holdout accuracy, leakage and degenerate inputs."""

import itertools
import random
import string
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tenderlake.functions.dates import parse_publication_date, utc_midnight
from tenderlake.models.agency_segments import SECTOR_SHARE_COLUMNS, segment_agencies
from tenderlake.models.cancellation_risk import score_cancellation_risk
from tenderlake.models.fitting import NotConverged
from tenderlake.models.sector_classifier import predict_sectors
from tenderlake.models.themes import NO_THEME, discover_themes
from tenderlake.models.value_estimator import estimate_values
from tenderlake.models.volume_forecast import forecast_volume
from tenderlake.operators.notices import get_current_notices
from tenderlake.queries.inputs import read_notices, read_records
from tenderlake.reports.agencies import estimate_distinct_agencies, store_daily_sketches
from tenderlake.reports.markets import QUANTILES, value_quantiles
from tenderlake.schemas import AGENCY, KEY, SECTOR_REVIEW, VALUE
from tenderlake.sources.tables import read_table
from tests.building import at_hour, make_df, record, records, rows_of

APRIL = date(2026, 4, 1)
MID_MARCH = date(2026, 3, 15)
NEXT_YEAR = date(2027, 1, 1)

pytestmark = pytest.mark.filterwarnings("error::tenderlake.models.fitting.NotConverged")


def generate_synthetic_words(count: int) -> list[str]:
    letter_tuples = itertools.product(string.ascii_lowercase, repeat=4)
    return [
        "z".join(letters) + "z" for letters in itertools.islice(letter_tuples, count)
    ]


def to_indexed_pandas(df, key: str = KEY) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def make_notices_df(spark, rows: list[dict]):
    """Build a DataFrame with one notice per dict of overrides to the default record."""
    landed_records = [
        record(i, f"n{i:05d}", **overrides) for i, overrides in enumerate(rows)
    ]
    return get_current_notices(records(spark, *landed_records))


def test_classifier_beats_keyword_baseline_without_label_leakage(spark, small_tables):
    notices = read_notices(spark, small_tables)
    reviews = read_table(spark, small_tables, "sector_reviews")
    result = to_indexed_pandas(predict_sectors(notices, reviews, APRIL))
    test = result[result.data_role == "test"]
    accuracy = (test.ramo_previsto == test.ramo_revisado).mean()
    assert len(result) == notices.count() and len(test) >= 100
    assert accuracy > max(0.85, (test.ramo_mei == test.ramo_revisado).mean())

    is_test = (F.col("reviewed_at") >= utc_midnight(APRIL)) & F.col(
        "ramo_revisado"
    ).isNotNull()
    masked_reviews = reviews.withColumn(
        "ramo_revisado", F.coalesce(F.when(is_test, "?"), "ramo_revisado")
    )
    uppercase_notices = notices.withColumn("objeto_compra", F.upper("objeto_compra"))
    assert to_indexed_pandas(
        predict_sectors(uppercase_notices, masked_reviews, APRIL)
    ).ramo_previsto.equals(result.ramo_previsto)


@pytest.mark.parametrize("labels", [[], ["TI"], ["TI", "Obras"]])
def test_classifier_predicts_known_labels_even_for_missing_text(spark, labels):
    # Regression check: observed metrics used to break serializing binary classifiers to executors.
    spark.range(1).observe(Observation(), F.count("*")).count()
    notices = make_notices_df(
        spark, [{"text": text} for text in ("rede", "muro", "", None)]
    )
    reviews = [(i, f"n{i:05d}", at_hour(0), label) for i, label in enumerate(labels)]
    result = to_indexed_pandas(
        predict_sectors(notices, make_df(spark, SECTOR_REVIEW, reviews), NEXT_YEAR)
    )
    assert list(result.ramo_previsto[: len(labels)]) == labels
    assert set(result.ramo_previsto) == set(labels or ["Outros"])


def test_classifier_predicts_majority_class_when_training_texts_have_no_tokens(spark):
    notices = make_notices_df(
        spark, [{"text": text} for text in (None, "", "1 2", "rede")]
    )
    labels = ["Obras", "TI", "TI"]
    reviews = [(i, f"n{i:05d}", at_hour(0), label) for i, label in enumerate(labels)]
    result = predict_sectors(notices, make_df(spark, SECTOR_REVIEW, reviews), NEXT_YEAR)
    assert rows_of(result, "ramo_previsto") == [("TI",)] * 4


def test_classifier_uses_rarest_term_in_large_vocabulary(spark):
    common_text = " ".join(generate_synthetic_words(70_000))
    texts = [
        common_text,
        common_text,
        f"{common_text} raríssima",
        "raríssima",
        "desconhecida",
    ]
    labels = ["Obras", "Obras", "TI"]
    reviews = [(i, f"n{i:05d}", at_hour(0), label) for i, label in enumerate(labels)]
    notices = make_notices_df(spark, [{"text": text} for text in texts])
    result = to_indexed_pandas(
        predict_sectors(notices, make_df(spark, SECTOR_REVIEW, reviews), NEXT_YEAR)
    )
    assert list(result.ramo_previsto[3:]) == ["TI", "Obras"]


def test_warns_when_fit_does_not_converge(spark, small_tables):
    with pytest.warns(NotConverged):
        estimate_values(
            read_notices(spark, small_tables), APRIL, hash_bits=8, max_iterations=2
        )


def test_value_estimates_beat_median_baseline_without_target_leakage(
    spark, small_tables
):
    notices = read_notices(spark, small_tables)
    result = to_indexed_pandas(estimate_values(notices, APRIL))
    test = result[result.data_role == "test"]
    median = result[result.data_role == "train"][VALUE].median()
    error = np.abs(np.log(test.valor_previsto / test[VALUE])).mean()
    assert error < 0.6 * np.abs(np.log(median / test[VALUE])).mean()
    assert (result.valor_previsto > 0).all() and np.isfinite(
        result.valor_previsto
    ).all()

    factor = F.when(parse_publication_date() >= APRIL, 1000).otherwise(1)
    perturbed_result = to_indexed_pandas(
        estimate_values(notices.withColumn(VALUE, F.col(VALUE) * factor), APRIL)
    )
    assert np.allclose(
        perturbed_result.valor_previsto, result.valor_previsto, rtol=1e-9
    )


@pytest.mark.parametrize(
    ("values", "estimate"), [([None, "0"], None), (["-1", "5", "5"], 5.0)]
)
def test_value_estimates_with_empty_or_constant_training_data(spark, values, estimate):
    notices = make_notices_df(spark, [{"value": value} for value in values])
    estimates = rows_of(estimate_values(notices, NEXT_YEAR), "valor_previsto")
    assert estimates == [(estimate,)] * len(values)


def test_risk_ranks_cancelled_notices_higher_without_temporal_leakage(
    spark, small_tables
):
    records_df = read_records(spark, small_tables)
    result = to_indexed_pandas(score_cancellation_risk(records_df, MID_MARCH))
    test = result[result.data_role == "test"]
    positive_scores = test.risk[test.cancelled].values
    negative_scores = test.risk[~test.cancelled].values
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.68
    assert result.risk.between(0, 1).all()

    is_before_cutoff = F.col("collected_at") < utc_midnight(MID_MARCH)
    status = F.when(is_before_cutoff, F.col("situacao_compra_nome")).otherwise(
        "Anulada"
    )
    perturbed_df = records_df.withColumn("situacao_compra_nome", status)
    perturbed_result = to_indexed_pandas(
        score_cancellation_risk(perturbed_df, MID_MARCH)
    )
    assert np.allclose(perturbed_result.risk, result.risk, rtol=1e-9)


def test_risk_model_trains_on_point_in_time_labels(spark):
    records_df = records(
        spark,
        record(1, "a"),
        record(30, "a", status="Anulada"),
        record(31, "b", status=None),
    )
    assert rows_of(score_cancellation_risk(records_df, date(2026, 5, 11))) == [
        ("a", "train", True, 0.0),
        ("b", "test", False, 0.0),
    ]


def test_segments_are_compact_stable_and_independent_of_partitioning(
    spark, small_tables
):
    notices = read_notices(spark, small_tables)
    result = to_indexed_pandas(segment_agencies(notices), AGENCY)
    shares = result[list(SECTOR_SHARE_COLUMNS.values())]
    centroids = shares.groupby(result.segment_no).mean()
    centroid_distances = np.linalg.norm(
        shares.values[:, None] - centroids.values, axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5] and result.notice_count.min() >= 20
    assert np.allclose(
        result.distance, centroid_distances[range(len(result)), result.segment_no - 1]
    )
    assert (result.distance <= centroid_distances.min(axis=1) + 0.001).all()
    assert (result.distance**2).sum() < 0.35 * (
        (shares - shares.mean()) ** 2
    ).values.sum()
    assert to_indexed_pandas(
        segment_agencies(notices.repartition(5)), AGENCY
    ).segment_no.equals(result.segment_no)


def test_agencies_with_equal_shares_form_one_segment(spark):
    notices = make_notices_df(
        spark, [{"agency": agency} for agency in ("1", "2", "", None)]
    )
    segments = segment_agencies(notices, min_notices=1)
    assert rows_of(segments, "segment_no", "distance") == [(1, 0)] * 3


def test_forecast_matches_least_squares_fit(spark):
    start_date, history_days = date(2026, 1, 1), 45
    rng = random.Random(2)
    series = {
        "SP": [rng.randrange(3) + day // 10 for day in range(history_days)],
        None: [max(0, 6 - day) for day in range(history_days)],
    }
    rows = [
        {"uf": uf, "published": str(start_date + timedelta(day))}
        for uf, counts in series.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    notices = make_notices_df(
        spark, rows + [{"published": "2025-12-31"}, {"published": None}]
    )
    forecast = rows_of(
        forecast_volume(notices, start_date, start_date + timedelta(history_days - 1))
    )

    days = np.arange(history_days + 28)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    for uf, counts in series.items():
        expected = (
            design_matrix[history_days:]
            @ np.linalg.lstsq(design_matrix[:history_days], counts)[0]
        )
        assert np.allclose(
            [row[3] for row in forecast if row[0] == uf], expected.clip(0), atol=1e-6
        )


def test_themes_recover_known_subjects_and_ignore_boilerplate(spark):
    subjects = ["hospedagem de atletas", "passagens rodoviárias", "tendas e palco"]
    common_phrases = ["para o gabinete", "na zona rural", "conforme memorial anexo"]
    texts = [
        f"{subject} {phrase}" for subject in subjects for phrase in common_phrases
    ] * 2
    classified_texts = [f"reforma {phrase}" for phrase in common_phrases] * 6
    notices = make_notices_df(
        spark, [{"text": text} for text in [*texts, None, *classified_texts]]
    )
    result = discover_themes(notices)
    assert rows_of(
        result.groupBy("theme_no", "telling_words", "theme_size").count()
    ) == [
        (NO_THEME, None, 1, 1),
        (1, "atletas,hospedagem", 6, 6),
        (2, "palco,tendas", 6, 6),
        (3, "passagens,rodoviarias", 6, 6),
    ]


def test_every_notice_gets_a_theme_when_vocabulary_exceeds_hash_space(spark):
    notices = make_notices_df(
        spark, [{"text": word} for word in generate_synthetic_words(2500) * 3]
    )
    themes = to_indexed_pandas(
        discover_themes(notices, max_themes=3, max_hash_bits=10)
    ).theme_no
    assert len(themes) == 7500 and (themes != NO_THEME).all()


def test_sketches_estimate_distinct_agencies_at_every_grouping_level(spark, lake):
    rng = random.Random(4)
    rows = [
        {
            "uf": rng.choice(["SP", "SP", None]),
            "agency": str(rng.randrange(9000)),
            "published": f"2026-0{rng.randrange(1, 3)}-{rng.randrange(10, 20)}",
        }
        for _ in range(12_000)
    ]
    rows += [{"uf": "BA", "agency": None, "published": "2026-03-01"}]
    rows += [{"uf": "RJ", "agency": "", "published": "2026-04-01"}]
    notices = make_notices_df(spark, [*rows, {"published": "lixo"}])
    result = rows_of(
        estimate_distinct_agencies(store_daily_sketches(lake, notices).read())
    )

    assert len(result) == 6 + 4 + 4 + 1
    for level, uf, month, total, estimate in result:
        agencies = [
            row["agency"]
            for row in rows
            if ("uf" not in level or row["uf"] == uf)
            and ("month" not in level or row["published"][:7] == str(month)[:7])
        ]
        assert total == len(agencies)
        assert estimate == pytest.approx(len(set(agencies) - {None}), rel=0.03)


def test_quantiles_are_observed_values_within_rank_error_bound(spark):
    rng = random.Random(6)
    groups = {
        "SP": [rng.randrange(-50, 10**6) for _ in range(9000)],
        None: [0, 3],
        "BA": [7],
    }
    rows = [
        {"uf": uf, "value": str(value)}
        for uf, values in groups.items()
        for value in values
    ]
    result = rows_of(
        value_quantiles(make_notices_df(spark, [*rows, {"uf": "RJ", "value": "NaN"}]))
    )

    assert [row[0] for row in result] == [None, "BA", "SP"]
    for uf, _, count, *estimates in result:
        assert count == len(groups[uf]) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = [
                rank
                for rank, value in enumerate(sorted(groups[uf]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )
