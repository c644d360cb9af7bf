"""Exact and near-duplicate clustering using Order MinHash and banded edit distance.

1. Identical texts are deduplicated into a single node.
2. Each node is compared with the centre of every LSH bucket it shares. This links a cluster of any
   size with a linear number of comparisons.
3. A bucket is resolved once all its nodes belong to one cluster. Nodes in the remaining buckets go
   through an exact prefix filter, which generates candidate pairs that could still merge clusters.

Buckets are never capped or expanded into all pairs, yet two similar texts that share a bucket
always end up in the same cluster. Column names refer to a cluster as a `class`.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.batches import (
    Columns,
    private_name,
    materialize_in_batches,
    to_list,
    sanitize_text,
    with_text_columns,
)
from tenderlake.llm.order_minhash import OrderMinHash, hash_words, occurrence_labelled
from tenderlake.operators.components import find_component_roots
from tenderlake.operators.joins import lookup_join, salted_join

_LINKS_PER_TASK = 1_000_000
_DIGEST, _ROW, _KEEP = map(private_name, ("digest", "row", "keep"))


def near_duplicate_classes(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's near-duplicate cluster as `class_id` (minimum id) and `class_size` (row count).

    Clustering is transitive, so a chain of near duplicates forms one cluster. Case and whitespace
    differences are ignored. Null, empty and blank texts form one cluster; a text shorter than a
    shingle only matches texts with the same words. Every row counts towards `class_size`, and a
    cluster with only null ids has a null `class_id`.
    """
    texts = _cluster_distinct_texts(docs, minhash, id_col, text_col)
    duplicate_clusters = materialize_in_batches(
        texts.groupBy("class")
        .agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"))
        .where(F.col("class_size") > 1)
    )
    cluster_lookup = materialize_in_batches(
        lookup_join(texts, duplicate_clusters, ["class"]).select(
            F.col("digest").alias(_DIGEST),
            F.struct("class_id", "class_size").alias(_ROW),
        )
    )
    output_columns = {
        "class_id": F.coalesce(F.col(_ROW).class_id, F.col(id_col)),
        "class_size": F.coalesce(F.col(_ROW).class_size, F.lit(1)),
    }
    docs_with_digest = docs.withColumn(_DIGEST, _digest(text_col))
    return (
        lookup_join(docs_with_digest, cluster_lookup, [_DIGEST], "left")
        .withColumns(output_columns)
        .drop(_DIGEST, _ROW)
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per cluster, as defined by `near_duplicate_classes`.

    The row with the lowest id (nulls last) is kept, with ties broken by the lowest text digest.
    Any remaining ties are broken arbitrarily.
    """
    texts = _cluster_distinct_texts(docs, minhash, id_col, text_col)
    sort_key = F.struct(F.col("id").isNull(), "id", "digest")
    representatives = materialize_in_batches(
        texts.groupBy("class")
        .agg(F.min(sort_key).digest.alias("kept"), F.sum("copies").alias("rows"))
        .where(F.col("rows") > 1)
    )
    keep_criteria = F.struct((F.col("digest") == F.col("kept")).alias("text"), "id")
    dedup_lookup = materialize_in_batches(
        lookup_join(texts, representatives, ["class"]).select(
            F.col("digest").alias(_DIGEST), keep_criteria.alias(_KEEP)
        )
    )
    is_representative = F.col(_KEEP).text & F.col(_KEEP).id.eqNullSafe(F.col(id_col))
    docs_with_digest = docs.withColumn(_DIGEST, _digest(text_col))
    deduplicated = lookup_join(docs_with_digest, dedup_lookup, [_DIGEST], "left").where(
        F.col(_KEEP).isNull() | is_representative
    )
    # Breaking ties shuffles every retained text, so skip it unless duplicate ids make ties possible.
    if _has_duplicates(docs, id_col):
        deduplicated = deduplicated.dropDuplicates([_DIGEST])
    return deduplicated.drop(_DIGEST, _KEEP)


def _has_duplicates(rows: DataFrame, column: str) -> bool:
    counts = rows.groupBy(F.col(column).alias("value")).count()
    return not counts.where(F.col("count") > 1).isEmpty()


def _digest(text_col: str) -> Column:
    return F.unhex(F.md5(sanitize_text(text_col)))


def _cluster_distinct_texts(
    docs: DataFrame, minhash: OrderMinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct text's `digest`, minimum `id`, number of `copies` and cluster (`class`)."""
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        _digest(text_col).alias("digest"),
    )
    texts = materialize_in_batches(
        with_text_columns(
            rows,
            "text",
            partial(_compute_sketches, minhash),
            "length long, keys array<long>",
        )
        .groupBy("digest")
        .agg(F.min("id"), F.count("*"), F.first("length"), F.first("keys"))
        .toDF("digest", "id", "copies", "length", "keys")
        .withColumn("node", F.monotonically_increasing_id())
    )
    bucket_members = materialize_in_batches(
        _filter_shared_keys(
            texts.select("node", "length", F.explode("keys").alias("key"))
        )
    )
    weights = bucket_members.groupBy("node").agg(F.sum("count").alias("weight"))
    nodes = materialize_in_batches(texts.drop("keys").join(weights, "node"))
    words = _get_node_words(nodes, rows)

    roots = _find_component_roots(
        _alike(
            _pair_with_bucket_centres(bucket_members, nodes, minhash), words, minhash
        )
    )
    unresolved_nodes = lookup_join(
        words, _find_unresolved_nodes(_with_class(bucket_members, roots)), ["node"]
    )
    edges = _alike(
        _find_cross_class_pairs(
            _select_prefix_shingles(unresolved_nodes, minhash), minhash
        ),
        words,
        minhash,
    )
    return _with_class(texts.drop("keys"), _find_component_roots(edges.union(roots)))


def _compute_sketches(minhash: OrderMinHash, texts: pa.Array) -> Columns:
    shingles = [minhash.shingles(words) for words in hash_words(texts)]
    return {
        "length": list(map(len, shingles)),
        "keys": list(map(minhash.buckets, shingles)),
    }


def _filter_shared_keys(entries: DataFrame) -> DataFrame:
    """Keep entries whose `key` occurs more than once and add its frequency as `count`."""
    shared_keys = materialize_in_batches(
        entries.groupBy("key").count().where(F.col("count") > 1)
    )
    return lookup_join(entries, shared_keys, ["key"])


def _get_node_words(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the hashed `words` of each node, computed from its source row with the lowest id."""
    join_key = F.struct("digest", "id").alias("row")
    node_texts = lookup_join(
        rows.select(join_key, "text"), nodes.select(join_key, "node"), ["row"]
    )

    def pack_word_hashes(texts: pa.Array) -> Columns:
        return {"words": [words.tobytes() for words in hash_words(texts)]}

    packed_words = with_text_columns(
        node_texts, "text", pack_word_hashes, "words binary"
    )
    return materialize_in_batches(
        packed_words.select("node", "words").dropDuplicates(["node"])
    )


def _pair_with_bucket_centres(
    bucket_members: DataFrame, nodes: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Pair each node with the centres of its buckets, skipping pairs with incompatible lengths.

    A bucket's centre is the member whose shared buckets have the largest total size (`weight`).
    """
    weighted_members = lookup_join(
        bucket_members, nodes.select("node", "weight"), ["node"]
    )
    centre = F.max(F.struct("weight", "node", "length")).alias("centre")
    lengths = F.col("length"), F.col("centre.length")
    return (
        lookup_join(
            bucket_members,
            materialize_in_batches(weighted_members.groupBy("key").agg(centre)),
            ["key"],
        )
        .where(F.col("node") != F.col("centre.node"))
        .where(_meets_min_overlap(F.least(*lengths), F.greatest(*lengths), minhash))
        .select("node", F.col("centre.node").alias("other"))
    )


def _find_unresolved_nodes(bucket_members: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a node from another cluster."""
    buckets = bucket_members.groupBy("key").agg(
        (F.min("class") < F.max("class")).alias("are_several")
    )
    unresolved_members = lookup_join(
        bucket_members, materialize_in_batches(buckets.where("are_several")), ["key"]
    )
    return materialize_in_batches(
        unresolved_members.select("node", "length", "class").distinct()
    )


def _select_prefix_shingles(nodes: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Select each node's prefix: shingles that could be the rarest it shares with a similar node.

    `rest` is the shingle's rank within the node by descending frequency. It is an upper bound on
    the overlap when that shingle is the rarest one shared.
    """

    @F.arrow_udf("array<long>")
    def compute_shingle_keys(words: pa.Array) -> pa.Array:
        keys = [
            occurrence_labelled(node_shingles).view(np.int64)
            for node_shingles in _iter_shingles(minhash, words)
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    nodes_with_keys = materialize_in_batches(
        nodes.withColumn("keys", compute_shingle_keys("words")).drop("words")
    )
    shingles = nodes_with_keys.select(
        "node", "length", "class", F.explode("keys").alias("key")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "key")
    return materialize_in_batches(
        _filter_shared_keys(shingles)
        .withColumn("rest", F.row_number().over(frequency_window))
        .where(_meets_min_overlap(F.col("rest"), F.col("length"), minhash))
        .drop("count")
    )


def _filter_cross_class_keys(entries: DataFrame) -> DataFrame:
    """Keep entries whose `key` spans multiple clusters, adding its most frequent one as `largest`."""
    cross_cluster_keys = (
        entries.groupBy("key", "class")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "class"))["class"].alias("largest"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
        .drop("n")
    )
    return lookup_join(entries, materialize_in_batches(cross_cluster_keys), ["key"])


def _find_cross_class_pairs(
    prefix_shingles: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return candidate pairs of nodes from different clusters that share a prefix shingle.

    Each key's largest cluster is excluded from one side of the join to avoid joining it to itself.
    """
    entries = materialize_in_batches(_filter_cross_class_keys(prefix_shingles))
    is_in_largest = F.col("class") == F.col("largest")
    smaller_cluster_entries = entries.where(~is_in_largest).select(
        "key", F.struct("node", "class", "length", "rest").alias("other")
    )
    other = F.col("other")
    return (
        salted_join(entries, smaller_cluster_entries, ["key"])
        .where(is_in_largest | (F.col("class") < other["class"]))
        .where(
            _meets_min_overlap(
                F.least("rest", other.rest), F.greatest("length", other.length), minhash
            )
        )
        .select("node", other.node.alias("other"))
    )


def _meets_min_overlap(
    overlap: Column, length: Column, minhash: OrderMinHash
) -> Column:
    """Check whether sharing `overlap` of `length` shingles can meet the similarity threshold."""
    return overlap >= length * minhash.similarity - 1e-6


def _alike(pairs: DataFrame, words: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Keep the candidate (`node`, `other`) pairs whose edit similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def are_similar(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        match_flags = map(
            minhash.are_alike,
            _iter_shingles(minhash, left_words),
            _iter_shingles(minhash, right_words),
        )
        return pa.array(match_flags, pa.bool_())

    return materialize_in_batches(
        salted_join(
            materialize_in_batches(pairs.distinct()),
            words.toDF("other", "other_words"),
            ["other"],
        )
        .join(words, "node")
        .where(are_similar.asNondeterministic()("words", "other_words"))
        .select("node", "other")
    )


def _iter_shingles(
    minhash: OrderMinHash, packed_words: pa.Array
) -> Iterator[np.ndarray]:
    return (
        minhash.shingles(np.frombuffer(words, np.uint32))
        for words in to_list(packed_words)
    )


def _with_class(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, roots, ["node"], "left")
    return joined.withColumn("class", F.coalesce("root", "node")).drop("root")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting bounded partitions locally to save iterations."""
    num_partitions = max(math.ceil(edges.count() / _LINKS_PER_TASK), 1)
    forest = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "node long, root long"
    )
    return (
        find_component_roots(forest)
        if num_partitions > 1
        else materialize_in_batches(forest)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the minimum node of its local connected component."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.not_equal(*roots[endpoints]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
