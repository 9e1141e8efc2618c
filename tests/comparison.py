"""Helpers for comparing a Spark result with a reference SQL query run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in ``archive_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(archive_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def assert_matches_sql(df: DataFrame, sql: str, archive_dir: str) -> int:
    """Assert that ``df`` and ``sql`` have the same schema and multiset of rows; return the row count.

    Doubles are compared with a floating-point tolerance. All other values must match exactly.
    """
    arrow_table: pa.Table = df.toArrow()
    with connect(archive_dir) as conn:
        conn.register("spark_rows", arrow_table)
        conn.execute("CREATE TABLE actual AS FROM spark_rows")
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [column[:2] for column in conn.execute(f"DESCRIBE {table}").fetchall()]
            for table in ("actual", "expected")
        )
        assert actual_schema == expected_schema

        exact_cols = [f'"{name}"' for name, dtype in actual_schema if dtype != "DOUBLE"]
        double_cols = [
            f'"{name}"' for name, dtype in actual_schema if dtype == "DOUBLE"
        ]
        predicates = [
            f"a.{name} IS DISTINCT FROM e.{name}" for name in ["_row", *exact_cols]
        ]
        predicates += [
            f"(a.{name} IS NULL) <> (e.{name} IS NULL)" for name in double_cols
        ]
        predicates += [
            f"abs(a.{name} - e.{name}) > 1e-9 * (1 + abs(e.{name}))"
            for name in double_cols
        ]
        numbered_select = f"SELECT *, row_number() OVER (ORDER BY {', '.join(exact_cols + double_cols)}) AS _row"
        mismatches = conn.execute(f"""
            SELECT a::VARCHAR, e::VARCHAR
            FROM ({numbered_select} FROM actual) a
            FULL JOIN ({numbered_select} FROM expected) e ON a._row = e._row
            WHERE {" OR ".join(predicates)}
            ORDER BY coalesce(a._row, e._row)
            LIMIT 3
            """).fetchall()
    assert not mismatches, f"first differing rows, actual and expected: {mismatches}"
    return arrow_table.num_rows
