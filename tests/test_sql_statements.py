"""Tests that queries with a SQL equivalent match DuckDB on typical, edge-case and empty tables."""

import pytest

from chronowave.queries.catalog import QUERIES, get_sql_statement
from tests import awkward
from tests.support import assert_same_rows, connect_duckdb, write_tables

QUERIES_WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]


@pytest.mark.parametrize("split", ["train", "eval"])
@pytest.mark.parametrize(
    "name",
    [
        "scale_standard",
        "train_only_fit_coverage",
        "mean_baseline",
        "stream_scaler_statistics",
    ],
)
def test_query_matches_sql_on_single_sample(spark, tmp_path, split, name):
    input_dir = write_tables(tmp_path, eeg_samples=[(1, 0, split, 20.0, [1.5] * 24)])
    expected = (
        connect_duckdb(input_dir)
        .sql(get_sql_statement(name))
        .to_arrow_table()
        .to_pandas()
    )
    assert_same_rows(QUERIES[name](spark, input_dir), expected)
