"""Film clusters for profiling: k-means over budget, income, audience score and cast size.

Spark ML's k-means (k-means|| initialisation, distributed Lloyd iterations) runs over the
standardised features; only the k centres travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import parsed_ratings, recent_us
from marquee.sources import tables

FEATURES = ["log10_budget", "log10_income", "score", "n_cast"]


def film_features(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated recent US films with positive dollar budget and income, a score, and cast size."""
    films = recent_us(movies).select(
        "title_id",
        F.log10(F.when(P.dollar_amount("budget_raw") > 0, P.dollar_amount("budget_raw").cast("double"))).alias(
            "log10_budget"),
        F.log10(F.when(P.dollar_amount("income_raw") > 0, P.dollar_amount("income_raw").cast("double"))).alias(
            "log10_income"),
        P.parse_rating("score").cast("double").alias("score"),
        F.size(P.split_cast("cast_raw")).cast("double").alias("n_cast"),
    ).dropna()
    return films.join(parsed_ratings(ratings).select("title_id").distinct(), "title_id", "left_semi")


def film_clusters_of(movies: DataFrame, ratings: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """(title_id, cluster, features...) for each clustered listing row."""
    data = film_features(movies, ratings)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(data)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("title_id", F.col("cluster").cast("int"), *FEATURES)


def film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_clusters_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
