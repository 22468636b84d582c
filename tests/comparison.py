"""Helpers for running the SQL definitions and comparing tables regardless of row order."""

from collections.abc import Sequence
from decimal import Decimal
from math import isclose

import duckdb
import pyarrow as pa

from tillwise.definitions import Definitions
from tillwise.sources.schemas import RAW_TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in RAW_TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


class ExpectedResults:
    """Results of the SQL definitions for one data directory. Each result is computed once and cached."""

    def __init__(self, data_dir: str, definitions: Definitions):
        self.definitions = definitions
        self.connection = connect(data_dir)

    def table(self, name: str) -> pa.Table:
        for table_name in self.definitions.in_order(name):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS\n{self.definitions.texts[table_name]}"
            )
        return self.connection.sql(f"SELECT * FROM {name}").to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        table = (
            self.table(name)
            if name in self.definitions
            else self.connection.table(name).to_arrow_table()
        )
        return table.to_pylist()


def index_by_key(rows: Sequence[dict], *columns: str) -> dict:
    """Index rows by a single column or a composite key tuple, asserting that the key is unique."""
    rows_by_key = {
        row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{columns} is not a key"
    return rows_by_key


def _sorted_rows(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    sorted_table = table.sort_by([(column, "ascending") for column in columns])
    return list(zip(*(sorted_table[column].to_pylist() for column in columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and multiset of rows. Only floats are compared with a tolerance."""
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if actual_row != expected_row:
            diffs = {
                name: (a, b)
                for name, a, b in zip(columns, actual_row, expected_row)
                if not _values_match(a, b)
            }
            assert (
                not diffs
            ), f"(actual, expected) {diffs} in the row starting {actual_row[:4]}"
