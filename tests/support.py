"""Builders for test input and helpers for comparing results. All data is synthetic."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronowave.queries.fragments import USABLE_CTE
from chronowave.sources.tables import SCHEMAS, create_local_df, get_table_path


def channels(*leading):
    """Return the given values, zero-padded to 24 channels."""
    return [*leading, *[0.0] * (24 - len(leading))]


def line(*leading):
    """Return a CSV line of the given values, zero-padded to 24 fields."""
    return ",".join(map(str, [*leading, *[0] * (24 - len(leading))]))


def make_recording_text(age, *lines):
    """Build the contents of a recording file from an age and data lines."""
    return "\n".join([f"# Age = {age}", "notes", "lead names", *lines, ""])


def make_table_df(spark, name, rows):
    """Create a DataFrame from rows, using the schema of the named input table."""
    return create_local_df(spark, rows, SCHEMAS[name])


def write_rows(path, name, rows):
    """Write one Parquet file with the named table's schema, using timezone-naive timestamps."""
    schema = StructType.fromDDL(SCHEMAS[name].replace("timestamp", "timestamp_ntz"))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir, **tables):
    """Write all input tables to a directory. Tables with no given rows are written empty."""
    for name in SCHEMAS:
        write_rows(get_table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def write_files(root, files):
    """Write each file's contents to its relative path under ``root``."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def query_usable_samples(connection, split):
    """Query DuckDB for the usable samples of one split."""
    return connection.sql(
        f"WITH {USABLE_CTE} SELECT * FROM usable WHERE split = '{split}'"
    ).df()


def to_pandas_utc(df):
    """Convert a Spark DataFrame to pandas with timezone-naive UTC timestamps."""
    pdf = df.toArrow().to_pandas()
    for column in pdf.select_dtypes("datetimetz"):
        pdf[column] = pdf[column].dt.tz_convert(None)
    return pdf


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""

    def to_sorted_pandas(df):
        df = df if isinstance(df, pd.DataFrame) else to_pandas_utc(df)
        sorted_index = df.round(7).sort_values(list(df.columns)).index
        return df.loc[sorted_index].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual), to_sorted_pandas(expected), rtol=1e-12, atol=1e-9
    )


def rmse(errors):
    """Return the root mean square of the errors."""
    return float(np.sqrt(np.mean(np.square(errors))))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def make_synthetic_rows():
    """Generate 32 recordings of 50 samples each, covering 8 ages.

    The second-to-last channel is categorical and the last is constant.
    """
    rng = np.random.default_rng(7)
    rows = []
    for recording_id in range(32):
        age = 11.0 + 8 * (recording_id % 8)
        values = rng.uniform(-0.5, 0.5, (50, 24))
        values[:, :4] += age / 10
        values[:, 22], values[:, 23] = rng.integers(-1, 2, 50), 7
        split = "train" if recording_id < 24 else "eval"
        rows += [
            (recording_id, idx, split, age, row)
            for idx, row in enumerate(values.tolist())
        ]
    return rows


def make_synthetic_samples(spark):
    """Return the rows from ``make_synthetic_rows`` as a DataFrame."""
    return make_table_df(spark, "eeg_samples", make_synthetic_rows())


def make_synthetic_files():
    """Return the rows from ``make_synthetic_rows`` as recording file contents, keyed by path."""
    lines_by_file = {}
    for recording_id, _, split, age, values in make_synthetic_rows():
        lines_by_file.setdefault((f"{split}/r{recording_id:02d}.csv", age), []).append(
            line(*values)
        )
    return {
        path: make_recording_text(age, *lines)
        for (path, age), lines in lines_by_file.items()
    }
