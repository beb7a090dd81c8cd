"""Helpers for comparing results against expected rows, DuckDB queries and exact solutions."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def collect_rows(frame: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def bag_of(frame: DataFrame, *columns: Column | str) -> Counter:
    """Collect rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(collect_rows(frame, *columns))


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once the DataFrame has been collected."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the schema and row multiset match a DuckDB query, rounding floats to eight decimal places."""
    table = frame.toArrow()
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    select_list = ", ".join(
        f'round("{f.name}", 8)' if pa.types.is_floating(f.type) else f'"{f.name}"'
        for f in fields
    )
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", table.cast(pa.schema(fields)))
        connection.execute(f"CREATE TABLE expected AS {sql}")

        def get_schema(table_name: str) -> list[tuple]:
            return [
                row[:2]
                for row in connection.execute(f"DESCRIBE {table_name}").fetchall()
            ]

        def diff_rows(left: str, right: str) -> list[tuple]:
            diff_sql = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right} LIMIT 5"
            return connection.execute(diff_sql).fetchall()

        assert get_schema("actual") == get_schema("expected")
        unexpected = diff_rows("actual", "expected")
        missing = diff_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}, missing rows: {missing}"


def exact_pagerank(edges: list[tuple[int, int, int]]) -> dict[int, float]:
    """Compute exact weighted PageRank by solving the linear system for its fixed point."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))
