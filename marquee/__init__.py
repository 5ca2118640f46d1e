"""marquee: film-catalogue analytics on Spark.

Banded averages, rating regressions, people rankings, cast-based rating prediction with
leave-one-out backtests, data quality reports, co-credit graph analyses and streaming upkeep
of ratings, each written as Spark DataFrame plans that run unchanged on a laptop or a cluster.
"""

__all__ = ["session"]
