"""Training and batch inference for a byte-level document quality classifier."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import (
    Columns,
    sizes_to_offsets,
    private_name,
    to_utf8_buffers,
    with_text_columns,
)
from tenderlake.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    Chunks,
    chunk_texts,
    train_network,
)
from tenderlake.llm.sampling import bounded_sample

MIN_QUALITY_SCORE = 0.3


def is_held_out(id_col: str, num_folds: int = 5) -> Column:
    """Return whether an id is in the holdout fold used for evaluation. False for null ids."""
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(0)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8000,
    max_chunks: int = 16,
    steps: int = 400,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Train the classifier on the documents labelled 0 or 1 in `labels`.

    Samples at most `max_documents` labelled documents, each with up to `max_chunks` chunks spread
    over its full length. Null ids and null labels are ignored, and conflicting labels for an id
    are averaged. If there are no labels, the network scores every text 0.5.
    """
    label = F.col(label_col).cast("double")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    doc_labels = (
        labels.where(label.between(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.avg(label).alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_docs = texts.join(
        F.broadcast(
            bounded_sample(materialize_as_table(doc_labels), max_documents, seed)
        ),
        "id",
    )
    training_data = (
        with_text_columns(
            sampled_docs, "text", partial(_sample_chunks, max_chunks), "chunks binary"
        )
        .select("id", "chunks", "label")
        .distinct()
        .orderBy(F.xxhash64("id", "chunks"))
        .limit(max_documents)
        .toArrow()
    )
    data, offsets = to_utf8_buffers(training_data["chunks"].combine_chunks())
    chunks = Chunks(data.reshape(-1, CHUNK_BYTES), np.diff(offsets) // CHUNK_BYTES)
    return train_network(chunks, training_data["label"].to_numpy(), steps, seed)


def score_quality(
    docs: DataFrame,
    network: ByteNetwork,
    *,
    threshold: float = MIN_QUALITY_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    The score depends only on the text and uses all of its bytes, so identical texts get the same
    score. Null and empty texts are scored as one chunk of padding. Requires no shuffle.
    """
    scored = _with_score(docs, network, text_col, "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    network: ByteNetwork,
    *,
    threshold: float = MIN_QUALITY_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, with their columns unchanged."""
    score_col = private_name("score")
    return (
        _with_score(docs, network, text_col, score_col)
        .where(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _sample_chunks(max_chunks: int, texts: pa.Array) -> Columns:
    chunks = chunk_texts(texts, max_chunks)
    chunks_by_text = np.split(chunks.data, sizes_to_offsets(chunks.counts)[1:-1])
    return {"chunks": [text_chunks.tobytes() for text_chunks in chunks_by_text]}


def _with_score(
    docs: DataFrame, network: ByteNetwork, text_col: str, score_col: str
) -> DataFrame:
    def score_batch(texts: pa.Array) -> Columns:
        # Round off floating-point noise that depends on how the matrix multiplication is blocked.
        return {score_col: network.probabilities(chunk_texts(texts)).round(10)}

    return with_text_columns(docs, text_col, score_batch, f"{score_col} double")
