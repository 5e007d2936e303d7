"""Helpers for comparing a Spark result with a DuckDB query result or another DataFrame."""

import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart import Warehouse, tables
from starmart.plans import star
from starmart.plans.silver import to_silver

Rows = DataFrame | pa.Table

INPUT_TABLES = (
    "bronze_vendas",
    "erp_files",
    "erp_records",
    "training_runs",
    "holdout_predictions",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(query))


def assert_rows_equal(actual: Rows, expected: Rows, ordered: bool = False) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    left, right = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(left) == _get_column_types(right)
    assert left.num_rows == right.num_rows
    for got, wanted in zip(
        _to_comparable_rows(left, ordered), _to_comparable_rows(right, ordered)
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def assert_star_matches(warehouse: Warehouse, bronze_df: DataFrame) -> None:
    """Assert that silver and the five star schema tables match a full rebuild from `bronze_df`."""
    silver_df = to_silver(bronze_df)
    sales_df = star.sale_lines(silver_df)
    assert_rows_equal(warehouse.read(tables.SILVER), silver_df)
    assert_rows_equal(warehouse.read(tables.FACT), star.to_fact(sales_df))
    for dimension in star.DIMENSIONS:
        assert_rows_equal(warehouse.read(dimension.table), dimension.members(sales_df))


def brute_force_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_comparable_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
