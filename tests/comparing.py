"""Helpers for running the reference SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import importlib
import io
import json
import math
import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.catalogue import discover_jobs
from tillhouse.sources.tables import SCHEMAS

JOBS = discover_jobs()


def _get_sql_statement(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


SQL_STATEMENTS = {
    name: statement for name in JOBS if (statement := _get_sql_statement(name))
}


def run_sql(statement: str, source_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            if path.is_file() or any(path.glob("*.parquet")):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement: str, source_dir: str | Path) -> list[dict]:
    return run_sql(statement, source_dir).to_pylist()


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, as a tuple of `columns` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is only final once the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def find_connected_components(edges: list[tuple]) -> list[set]:
    """Return the connected components of an undirected graph, using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        components.append(component)
    return components


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal schemas and rows, allowing for floating-point error and JSON whitespace and key order."""
    got = actual.toArrow()
    assert _columns(got) == _columns(expected)
    got_rows = _sorted_rows(got)
    expected_rows = _sorted_rows(expected)
    for got_row, expected_row in zip(got_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"
    assert len(got_rows) == len(expected_rows)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        is_list = pa.types.is_list(data_type) or pa.types.is_large_list(data_type)
        return (
            f"list of {format_type(data_type.value_type)}"
            if is_list
            else str(data_type).removeprefix("large_")
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    if "row_json" in columns:
        columns["row_json"] = [
            json.dumps(json.loads(text), sort_keys=True) for text in columns["row_json"]
        ]
    rows = zip(*columns.values(), strict=True)
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12)
    return got == expected
