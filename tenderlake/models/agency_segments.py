"""Agency segmentation by the sector mix of their purchases."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.models.clustering import fit_kmeans
from tenderlake.schemas import AGENCY

SECTOR_SHARE_COLUMNS = {
    "Obras": "share_obras",
    "TI": "share_ti",
    "Serviços": "share_servicos",
    "Compras": "share_compras",
    "Outros": "share_outros",
}


def segment_agencies(
    notices: DataFrame, max_segments: int = 5, min_notices: int = 20, starts: int = 4
) -> DataFrame:
    """Cluster agencies with at least `min_notices` notices by their sector shares.

    Returns each agency's shares, `segment_no` and `distance` to its segment's centroid. Segments
    come from the best of `starts` seeded k-means runs and are numbered in centroid sort order.
    """
    shares = list(SECTOR_SHARE_COLUMNS.values())
    profiles = (
        notices.where(F.col(AGENCY).isNotNull())
        .groupBy(AGENCY)
        .agg(
            F.count("*").alias("notice_count"),
            *[
                (F.count_if(F.col("ramo_mei") == sector) / F.count("*")).alias(share)
                for sector, share in SECTOR_SHARE_COLUMNS.items()
            ],
        )
        .where(F.col("notice_count") >= min_notices)
    )
    points = materialize(
        VectorAssembler(inputCols=shares, outputCol="features").transform(profiles)
    )
    model = fit_kmeans(points, AGENCY, starts, k=max_segments, maxIter=100, tol=1e-5)
    clustered = (
        model.transform(points) if model else points.withColumn("prediction", F.lit(0))
    )

    # At most `max_segments` rows.
    centroids = clustered.groupBy("prediction").agg(
        F.array(*map(F.avg, shares)).alias("mean")
    )
    ordered = centroids.agg(
        F.sort_array(F.collect_list(F.struct("mean", "prediction"))).alias("all")
    )
    segments = ordered.select(F.posexplode("all")).select(
        (F.col("pos") + 1).alias("segment_no"), "col.*"
    )
    squared_diffs = [
        (F.col(share) - F.col("mean")[i]) ** 2 for i, share in enumerate(shares)
    ]
    return clustered.join(F.broadcast(segments), "prediction").select(
        *profiles.columns, "segment_no", F.sqrt(sum(squared_diffs)).alias("distance")
    )
