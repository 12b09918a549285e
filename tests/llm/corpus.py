"""Small synthetic corpora and helpers for checking results."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchfirst.cross_checks import render_sql
from tests.support import assert_same

Document = tuple[int | None, str | None]

# Names that operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "key",
        "_key",
        "__key",
        "_result",
        "_copy",
        "_original",
        "_range",
        "_position",
        "_start",
    ),
    *(
        "hash",
        "row",
        "order",
        "size",
        "rank",
        "group",
        "start",
        "end",
        "words",
        "token",
        "root",
    ),
    *(
        "fingerprint",
        "score",
        "n_words",
        "secrets",
        "token_ids",
        "decoded",
        "shard",
        "verdict",
    ),
    "a.b",
)


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[Document]:
    """Build documents with null, empty or very long text, null or reused IDs and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "É\u00a0İ ǅ \u212a Σ \x00 \x1c \u0085 😀 ▁ \ufeff"),
        (9005, make_random_text(1, 60_000)),
        (9006, "x" * 100_000),
        (None, make_random_text(2, 50)),
        (None, make_random_text(3, 50)),
        (None, None),
        (9007, make_random_text(4, 50)),
        (9007, make_random_text(5, 50)),
        *[(9008, make_random_text(6, 50))] * 2,
        (-(2**63), "one"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": i, "text": text} for i, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def assert_columns_preserved(result: pa.Table, *overwritten: str) -> None:
    """Assert that each column added by ``with_colliding_columns`` appears exactly once.

    Columns listed in ``overwritten`` must have changed, and all others must be unchanged.
    """
    assert len(set(result.column_names)) == len(result.column_names)
    unchanged = {
        name for name in COLLIDING_COLUMN_NAMES if result[name][0].as_py() == "mine"
    }
    assert unchanged == set(COLLIDING_COLUMN_NAMES) - set(overwritten)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Collect rows in a deterministic order, sorting by ``repr`` to handle nulls and lists."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )
    return sorted(result, key=repr)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result matches the named DuckDB query's column names, types and rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(render_sql(query_name)).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return re.search("Python|InArrow|InPandas", get_executed_plan(df)) is not None
