"""Compare result tables regardless of row order, with a tolerance for floating point."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "measurements",
    "archive_rows",
    "readings",
    "live_payloads",
    "station_catalog",
    "saved_models",
)


def run_sql(sql: str, snapshot_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB with the snapshot's tables as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{snapshot_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas with sorted rows and timezone-naive UTC timestamps."""
    return _normalize_result(result).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas, nulls and values match; floats may differ by `tolerance`."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right), f"values differ in {name}"


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    fields_floats_last = sorted(
        schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (f.name, "ascending")
        for f in fields_floats_last
        if not pa.types.is_nested(f.type)
    ]
    return table.cast(schema).sort_by(sort_keys)
