"""Made-up documents for the tests of the text operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = ["harbour", "lantern", "meadow", "orchard", "quarry", "river", "saddle", "timber", "valley", "window",
              "anchor", "barrel", "candle", "drizzle", "ember", "furrow", "garden", "hollow", "island", "jetty"]


def sentence(rng: random.Random, n: int, vocabulary: list[str] = VOCABULARY) -> str:
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text, lang, source) rows with the columns of the documents table."""
    return spark.createDataFrame([(*row, None if row[1] is None else len(row[1])) for row in rows], SCHEMA)


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, ties, repeated rows and a repeated id."""
    rng = random.Random(1)
    plain = sentence(rng, 40)
    return [(1, None, "en", "web"), (2, "", "en", "web"), (3, " \n\t\r ", "en", None), (4, "word", None, "web"),
            (5, sentence(rng, 30_000), "en", "web"), (6, plain, "en", "web"), (6, plain, "en", "web"),
            (7, plain, "de", "books"), (8, sentence(rng, 60), "en", "web"), (8, sentence(rng, 60), "en", "books"),
            (None, sentence(rng, 50), "en", "web"), (9, "\u00a0é\u2003ü 😀 \x00 z\u0301", "fr", "web"), (None, None, None, None)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd rows, with further columns named like those that operators work with."""
    docs = documents(spark, odd_rows())
    for name in ("row", "size", "share", "lines", "key", "gone_id", "shard", "copies", "node", "m", "stratum", "bits",
                 "n_words", "kept", "ids", "chosen_copies", "a.b"):
        docs = docs.withColumn(name, F.lit("extra"))
    return docs


def as_rows(docs: DataFrame) -> list[tuple]:
    return sorted(map(tuple, docs.collect()), key=repr)
