"""Helpers for displaying and writing a job's report tables."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from chronowave.defaults import PREVIEW_ROWS
from chronowave.sources.stored import overwrite_table

Report = Mapping[str, DataFrame]


def show_report(report: Report, max_rows: int = PREVIEW_ROWS) -> None:
    """Print each table's name, row count and up to ``max_rows`` rows."""
    for name, table in report.items():
        print(f"{name}: {table.count()} rows")
        table.show(max_rows, truncate=False)


def write_and_show_report(
    report: Report, output: str, max_rows: int = PREVIEW_ROWS
) -> None:
    """Write each full table under ``output/report`` and print its row count, path and a preview."""

    def write_table(name: str) -> tuple[str, DataFrame]:
        folder = f"{output}/report/{name}"
        stored = overwrite_table(report[name], folder)
        head = (
            stored.orderBy("_metadata.file_name", "_metadata.row_index")
            .limit(max_rows)
            .toArrow()
        )
        row_count = len(head) if len(head) < max_rows else stored.count()
        preview = stored.sparkSession.createDataFrame(head, stored.schema)
        return f"{name}: {row_count} rows in {folder}", preview

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(table.sparkSession)(write_table), name
            )
            for name, table in report.items()
        ]
    for heading, preview in (future.result() for future in futures):
        print(heading)
        preview.show(max_rows, truncate=False)
