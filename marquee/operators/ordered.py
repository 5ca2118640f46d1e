"""Sorted rows of a key in slices, for keys too frequent to be sorted in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def in_slices(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with a ``slice`` number that grows along ``order``, stored.

    Slices are ranges of the order of nearly equal size. A key that stands first in it has its rows in one or a few slices
    next to each other, so a window over key and slice is never larger than a slice, and what one slice
    needs to know of those before it is a row for each key and slice.
    """
    dealt = rows.repartitionByRange(*order)
    return cut_lineage(dealt.withColumn("slice", F.spark_partition_id()))
