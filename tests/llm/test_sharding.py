import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlake.llm.sharding import assign_shards, write_shards
from tests.building import make_df, rows_of

SOURCE_SIZES = {"hot": 2000, "web": 700, "books": 250, None: 47, "null": 3}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (doc_id, f"text {doc_id % 9}", source) for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, "doc_id bigint, text string, source string", rows)


def test_order_matches_global_sort_by_fractional_rank(docs):
    stratum = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    hashed_docs = docs.select(
        F.xxhash64(F.lit(0), "doc_id", "text"), F.xxhash64(F.lit(0), stratum), "*"
    )
    ranks, sort_keys = Counter(), []
    for _, stratum_hash, doc_id, _, source in sorted(hashed_docs.collect()):
        sort_keys.append(
            (
                (ranks[source] + (stratum_hash % 2**64 >> 32) / 2**32)
                / SOURCE_SIZES[source],
                doc_id,
            )
        )
        ranks[source] += 1

    assignments = rows_of(assign_shards(docs, 7), "shard", "slot", "doc_id")
    assert [row[2] for row in assignments] == [
        doc_id for _, doc_id in sorted(sort_keys)
    ]


def test_shards_are_balanced_and_stratified_with_contiguous_slots(docs):
    assignments = rows_of(assign_shards(docs, 7), "shard", "slot", "source")
    for shard in range(7):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert len(shard_rows) in (428, 429)
        assert [slot for _, slot, _ in shard_rows] == list(range(len(shard_rows)))
        source_counts = Counter(source for _, _, source in shard_rows)
        assert all(
            abs(source_counts[source] - size / 7) <= 2
            for source, size in SOURCE_SIZES.items()
        )


def test_assignment_depends_on_seed_but_not_partitioning(docs):
    def get_assignments(df, seed):
        return rows_of(assign_shards(df, 7, seed=seed), "doc_id", "shard", "slot")

    assert (
        get_assignments(docs, 1)
        == get_assignments(docs.repartition(5), 1)
        != get_assignments(docs, 2)
    )


def test_rows_get_distinct_shards_when_shard_count_exceeds_row_count(docs):
    sample_docs = docs.where("doc_id < 5").withColumn("source", F.col("doc_id"))
    assignments = rows_of(assign_shards(sample_docs, 24), "shard", "slot")
    assert len(set(assignments)) == 5 and {slot for _, slot in assignments} == {0}
    with pytest.raises(ValueError):
        assign_shards(sample_docs, 0)


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(1000))


def test_plan_has_no_python_udfs_or_cross_joins(docs, capsys):
    assign_shards(docs, 7).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
