"""Helpers for writing input tables and comparing results."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fareloom.schemas import TABLE_SCHEMAS


def append_input_file(data_dir, table_name, rows):
    """Append dict rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the input table's schema."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
    return spark.createDataFrame(table, TABLE_SCHEMAS[table_name])


def get_reference_sql(job):
    """Return the job's reference SQL query, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.register(f"{table_name}_files", pq.read_table(path))
                connection.execute(
                    f"CREATE TABLE {table_name} AS FROM {table_name}_files"
                )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns, types and rows, within floating-point tolerance."""
    actual, expected = (
        r if isinstance(r, pa.Table) else r.toArrow() for r in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df):
    """Return the physical plan as text (the final adaptive plan if the DataFrame has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table):
    types = ([t.value_type] if pa.types.is_list(t) else t for t in table.schema.types)
    return list(zip(table.schema.names, types))


def _order(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
