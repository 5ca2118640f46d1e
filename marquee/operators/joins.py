"""An inner join whose work is even over the tasks, however often single keys occur on either side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of the work for each shuffle partition; a key with more than one part's share is divided.
PARTS_PER_PARTITION = 8


def key_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """(key, a, b): the rows of each side for every key of both."""
    return left.groupBy(key).agg(F.count(F.lit(1)).alias("a")).join(right.groupBy(key).agg(F.count(F.lit(1)).alias("b")), key)


def balanced_lookup(rows: DataFrame, table: DataFrame, key: str, counted: DataFrame | None = None) -> DataFrame:
    """All ``rows`` with the columns of ``table``, which has each key once; null where it lacks the key.

    Keys of very many rows are divided, whether the table has them or not. Where ``rows`` are costly to compute,
    ``counted`` is a stored table with about as many of each key, so that they are computed only once.
    """
    counts = (rows if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("a")).withColumn("b", F.lit(1))
    return balanced_join(rows, table, key, counts, "left")


def heavy_keys(counts: DataFrame, key: str, parts: int) -> DataFrame:
    """(key, n_left, n_right): into how many slices each side of a key with many pairs is cut.

    A key is heavy if its pairs exceed the ``parts``-th part of all pairs, so there are fewer than ``parts``
    heavy keys, whatever the data. The slices are chosen so that each pair of slices holds one such part at most.
    """
    counts = counts.select(key, F.col("a").cast("double").alias("a"), F.col("b").cast("double").alias("b"))
    share = counts.agg(F.greatest(F.sum(F.col("a") * F.col("b")) / parts, F.lit(1.0)).alias("share")).scalar()
    heavy = counts.withColumn("share", share).where(F.col("a") * F.col("b") > F.col("share"))
    side = F.sqrt("share")
    return heavy.select(key, F.ceil(F.col("a") / F.greatest(side, F.col("share") / F.col("b"))).cast("int").alias("n_left"),
                        F.ceil(F.col("b") / F.greatest(side, F.col("share") / F.col("a"))).cast("int").alias("n_right"))


def balanced_join(left: DataFrame, right: DataFrame, key: str, counts: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` on ``key``, heavy keys divided on both sides.

    Of a heavy key, the rows of each side are dealt out over slices, and each slice meets every
    slice of the other side in a task of its own. Other keys are joined as usual. Unless the caller has the
    ``counts`` of the keys (see ``key_counts``), both inputs are read twice, to count and to join. Null keys match nothing.
    Other kinds of join than inner ones need a right side that has each key once (see ``balanced_lookup``).
    """
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = key_counts(left, right, key) if counts is None else counts
    # Fewer rows than parts, a fixed number; see heavy_keys.
    heavy = F.broadcast(heavy_keys(counts, key, PARTS_PER_PARTITION * partitions))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Every row in a slice of its own side, once for each slice of the other."""
        # By content, so that a task that runs again deals its rows out alike.
        slices = F.coalesce(F.col(own), F.when(F.col(key).isNull(), PARTS_PER_PARTITION * partitions), F.lit(1))
        mine = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), slices).cast("int")
        copies = F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)
        marked = rows.join(heavy, key, "left").withColumn(f"_{own}", mine)
        return marked.withColumn(f"_{other}", F.explode(copies)).drop("n_left", "n_right")

    return dealt(left, "n_left", "n_right").join(dealt(right, "n_right", "n_left"), [key, "_n_left", "_n_right"], how).drop(
        "_n_left", "_n_right")
