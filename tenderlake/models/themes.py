"""Theme discovery for notices that match no sector rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.execution import materialize, materialize_as_table
from tenderlake.functions.sectors import DEFAULT_SECTOR
from tenderlake.models.clustering import fit_kmeans
from tenderlake.models.features import normalized_words, with_features
from tenderlake.operators.joins import lookup_join
from tenderlake.operators.versions import top_per_group
from tenderlake.schemas import KEY

NO_THEME = 0

_MIN_NOTICES_PER_WORD = 3
_MIN_ODDS_RATIO = 2
_WORDS_PER_THEME = 6
_FEATURES_PER_WORD = 16


def discover_themes(
    notices: DataFrame, max_themes: int = 40, max_hash_bits: int = 16
) -> DataFrame:
    """Return each unclassified notice's `theme_no`, theme size and keywords (`telling_words`).

    Notices are clustered by k-means with cosine distance. The vocabulary is exactly the words
    overrepresented in unclassified notices, which keeps official boilerplate from forming themes.
    Words are hashed into at most 2^`max_hash_bits` features, so the vocabulary is never truncated.
    Theme 1 is the largest. Notices with no vocabulary words get theme 0 and no keywords.
    """
    tokenized = materialize(
        notices.select(
            KEY,
            (F.col("ramo_mei") == DEFAULT_SECTOR).alias("is_unclassified"),
            F.array_distinct(
                normalized_words(F.col("objeto_compra"), min_letters=4)
            ).alias("words"),
        )
    )
    vocabulary = materialize_as_table(_find_discriminative_words(tokenized))
    occurrences = tokenized.where("is_unclassified").select(
        KEY, F.explode_outer("words").alias("word")
    )
    members = materialize(
        lookup_join(
            occurrences,
            vocabulary.withColumn("telling", F.col("word")),
            ["word"],
            "left",
        )
        .groupBy(KEY)
        .agg(F.collect_list("telling").alias("words"))
        .withColumn("prediction", F.lit(None).cast("int"))
    )
    has_words = F.size("words") > 0
    hash_bits = min(
        (_FEATURES_PER_WORD * vocabulary.count()).bit_length(), max_hash_bits
    )
    points = with_features(
        members.where(has_words).drop("prediction"), F.col("words"), hash_bits
    )
    if model := fit_kmeans(
        points, KEY, starts=3, k=max_themes, distanceMeasure="cosine"
    ):
        clustered = model.transform(points).select(*members.columns)
        members = materialize(clustered.union(members.where(~has_words)))
    return _with_themes(members)


def _find_discriminative_words(tokenized: DataFrame) -> DataFrame:
    """Return the words that at least double a notice's odds of being unclassified."""
    unclassified = F.count_if("is_unclassified")
    classified = F.count_if(~F.col("is_unclassified"))
    total_unclassified, total_classified = tokenized.agg(
        unclassified, classified
    ).first()
    is_discriminative = F.col("inside") * float(total_classified) >= F.col(
        "outside"
    ) * float(total_unclassified * _MIN_ODDS_RATIO)
    return (
        tokenized.select("is_unclassified", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(unclassified.alias("inside"), classified.alias("outside"))
        .where(is_discriminative & (F.col("inside") >= _MIN_NOTICES_PER_WORD))
        .select("word")
    )


def _get_top_words(members: DataFrame) -> dict[int, str]:
    """Return each cluster's top words, keeping those at least 25% as frequent as the first."""
    occurrences = members.select("prediction", F.explode("words").alias("word"))
    word_counts = occurrences.groupBy("prediction", "word").count()
    order = [F.desc("count"), F.asc("word")]
    top_words = (
        top_per_group(word_counts, ["prediction"], order, _WORDS_PER_THEME, "place")
        .withColumn("most", F.max("count").over(Window.partitionBy("prediction")))
        .where(4 * F.col("count") >= F.col("most"))
        .groupBy("prediction")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word"))).word, ","
            )
        )
    )
    return dict(top_words.collect())


def _with_themes(members: DataFrame) -> DataFrame:
    top_words = _get_top_words(members)
    # One count per cluster, plus one for the unclustered notices.
    sizes = dict(members.groupBy("prediction").count().collect())
    default_theme = F.struct(F.lit(NO_THEME), F.lit(sizes.pop(None, 0)), F.lit(None))
    ranked_clusters = sorted(
        sizes, key=lambda cluster: (-sizes[cluster], top_words[cluster])
    )
    cases = [
        F.when(
            F.col("prediction") == cluster,
            F.struct(F.lit(theme_no), F.lit(sizes[cluster]), F.lit(top_words[cluster])),
        )
        for theme_no, cluster in enumerate(ranked_clusters, start=1)
    ]
    theme = F.coalesce(*cases, default_theme).cast(
        "struct<theme_no: int, theme_size: bigint, telling_words: string>"
    )
    return members.withColumn("theme", theme).select(KEY, "theme.*")
