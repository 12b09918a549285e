"""Test helpers for comparing results and injecting failures."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from patchfirst.cross_checks import render_sql
from patchfirst.datasets import EXTRACT_SCHEMAS
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import Table


def collect_rows_in_order(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their original order, with timestamps in UTC."""
    table = _to_arrow(result)
    return list(
        zip(*(_to_pylist(table[name]) for name in columns or table.column_names))
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic sort order."""
    return sorted(collect_rows_in_order(result, *columns), key=_sort_key)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_pylist(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (
        column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column
    ).to_pylist()


def _sort_key(row: tuple) -> tuple:
    """Sort nulls first; compare floats last so rounding cannot reorder otherwise distinct rows."""
    exact_key = [
        (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
    ]
    return exact_key, [f"{value:.9e}" for value in row if isinstance(value, float)]


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same(found: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    assert_same_rows(collect_rows_in_order(found), collect_rows_in_order(expected))


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    found_rows = sorted(found, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(found_rows, expected_rows):
        if not all(map(_is_close, found_row, expected_row)):
            assert found_row == expected_row
    assert len(found_rows) == len(expected_rows)


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement over an extract."""
    with duckdb.connect() as connection:
        for table in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, name: str, data_dir: Path | str
) -> None:
    """Assert that the result matches the named SQL cross-check in columns, types and rows."""
    found = _to_arrow(result)
    expected = run_sql(data_dir, render_sql(name))
    assert _get_column_types(found) == _get_column_types(expected)
    assert_same(found, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def roc_auc(labeled_scores: Sequence[tuple[float, bool]]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    negatives = sorted(score for score, label in labeled_scores if not label)
    return fmean(
        (bisect_left(negatives, score) + bisect_right(negatives, score))
        / 2
        / len(negatives)
        for score, label in labeled_scores
        if label
    )


def fail_once(
    monkeypatch, lakehouse: Lakehouse, method_name: str, table: Table
) -> None:
    """Simulate a crash on the method's next write to the table: write no rows, then raise."""
    original_write = getattr(lakehouse, method_name)

    def write_with_failure(target: Table, *args) -> None:
        if target.name != table.name:
            return original_write(target, *args)
        monkeypatch.setattr(lakehouse, method_name, original_write)
        original_write(target, *args[:-1], args[-1].limit(0))
        raise OSError("simulated failure")

    monkeypatch.setattr(lakehouse, method_name, write_with_failure)
