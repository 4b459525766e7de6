"""Helpers for running DuckDB queries on a data folder and comparing the results with Spark's."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lanewise.sources.schemas import TABLE_SCHEMAS


def query_sql_rows(data_dir, query: str) -> list[dict]:
    """Register each table in ``data_dir`` as a DuckDB view, run the query and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert equal rows and column order, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(
            collect_rows(dataset) if isinstance(dataset, DataFrame) else dataset,
            key=_sort_key,
        )
        for dataset in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(
            got, wanted
        ), f"{len(actual)} and {len(expected)} rows\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def find_reference_components(edges: list[tuple]) -> list[set]:
    """Return the connected components using a naive reference implementation."""
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes.intersection(edge)]
        components = [nodes for nodes in components if nodes not in overlapping]
        components.append(set(edge).union(*overlapping))
    return components


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so rounding error cannot reorder distinct rows."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row.values()
        if not isinstance(value, float | list)
    ]
    float_values = [value for value in row.values() if isinstance(value, float)]
    return exact_values, [
        (True, 0) if math.isnan(value) else (False, value) for value in float_values
    ]


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        # Large values are epoch seconds, where even a tiny relative error is significant.
        return both_nan or math.isclose(got, wanted, rel_tol=1e-14, abs_tol=1e-9)
    return got == wanted
