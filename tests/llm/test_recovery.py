"""Test that operators that shuffle return the same rows when completed map outputs are lost."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.decontamination import find_contamination
from tenderlake.llm.near_duplicates import near_duplicate_classes
from tenderlake.llm.packing import pack_documents
from tenderlake.llm.sharding import assign_shards
from tenderlake.llm.substring_dedup import remove_repeated_passages
from tests.building import make_df
from tests.llm.corpora import make_documents_df, make_prose

BENCHMARK_TEXT = make_prose(20, seed=1000)
TEXTS = [
    f"{make_prose(100, seed % 70)} {BENCHMARK_TEXT if seed % 9 == 0 else seed % 3}"
    for seed in range(200)
]


@contextmanager
def losing_map_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle map outputs whenever a job starts.

    Yields the IDs of the jobs that triggered a loss.
    """
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    status_tracker = sc.statusTracker()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    affected_job_ids: set[int] = set()
    stop_event = threading.Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.update(new_job_ids)

    thread = threading.Thread(target=drop_map_outputs)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.fixture(scope="module")
def operators(spark, vocabulary):
    benchmark = make_df(spark, "item_id bigint, text string", [(7, BENCHMARK_TEXT)])
    return {
        "contamination": partial(find_contamination, benchmark=benchmark),
        "classes": near_duplicate_classes,
        "packing": partial(pack_documents, vocabulary=vocabulary, group_pieces=50),
        "shards": partial(assign_shards, shards=5),
        "repeats": partial(
            remove_repeated_passages, shard_words=2000, broadcast_shards=0
        ),
    }


@pytest.mark.parametrize(
    "name", ["contamination", "classes", "packing", "shards", "repeats"]
)
def test_map_output_loss_does_not_change_results(spark, operators, name):
    docs = materialize_as_table(
        make_documents_df(spark, TEXTS).withColumn("source", F.col("doc_id") % 3)
    )

    def run_operator() -> list[str]:
        return sorted(map(str, materialize_as_table(operators[name](docs)).collect()))

    expected = run_operator()
    with losing_map_outputs(spark) as affected_job_ids:
        assert run_operator() == expected
    assert affected_job_ids


def test_map_output_loss_triggers_recomputation(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def delay_and_count(batches: Iterator) -> Iterator:
        time.sleep(0.2)
        yield from batches
        task_runs.add(1)

    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = df.mapInArrow(delay_and_count, df.schema).repartition(1)
    with losing_map_outputs(spark):
        assert len(df.collect()) == 10
    assert task_runs.value > 4
