"""Small test corpora. All text, personal data and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tenderlake.llm.batches import arrow_schema
from tenderlake.llm.tables import CORPUS_SCHEMAS
from tenderlake.sources.tables import table_path
from tests.building import make_df

DOCS = "doc_id bigint, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va xe zi ão é".split()
_STOPWORDS = "the of and to in a is that".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random pseudo-words mixed with stopwords."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def make_prose(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def apply_random_edits(
    original: Sequence[str], edit_count: int, rng: random.Random
) -> list[str]:
    """Return a copy with `edit_count` random word insertions, deletions or substitutions."""
    edited = list(original)
    for _ in range(edit_count):
        position = rng.randrange(len(edited))
        delete_count, insert_count = rng.choice([(0, 1), (1, 0), (1, 1)])
        edited[position : position + delete_count] = [
            f"new{rng.randrange(10**6)}"
        ] * insert_count
    return edited


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, DOCS, enumerate(texts)).repartition(3)


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect one column, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def edit_distances(
    pattern: Sequence, text: Sequence, anywhere: bool = False
) -> list[int]:
    """Return the last row of the Levenshtein matrix.

    If `anywhere` is set, the match may start at any position in `text`.
    """
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                    previous_row[j] + (pattern_symbol != text_symbol),
                )
            )
    return row


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to `data_dir` and return its path.

    Omitted tables are empty, and short rows are padded with nulls.
    """
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()
