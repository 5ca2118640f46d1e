"""Writers for result and typed tables.

Results are written whole, by Spark's own writers, to a folder the caller names: each task
writes its partition and the job commits them together, so a failed attempt leaves no half
table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` in ``fmt`` (parquet, orc, json or csv with a header)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a small report table as a single file, for people to open directly.

    The single partition is formed by a final shuffle, so the work before it stays parallel.
    """
    write_table(df.repartition(1), path, fmt)
