"""Small hand-made film tables covering band edges, dirty values and cast-matching corner cases.

All titles, names and numbers are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import CREDITS_SCHEMA, MOVIES_SCHEMA, PEOPLE_SCHEMA, RATINGS_SCHEMA

# title_id, year_raw, country, cast_raw, score, budget_raw, income_raw, rating (None: no ratings row)
FILMS = [
    ("tt01", "2000", "USA", "Ann, Bob, Cy", "8.0", "$ 100000000", "$ 100000000", "8.3"),
    ("tt02", "2005", "UK, USA", "Ann, Bob", "6.0", "$ 50000000", "$ 50000000", "7.3"),
    ("tt03", "2010", "USA", "Cy, Dee, Dee", "4.0", "$ 10000000", "$ 10000000", "5.0"),
    ("tt04", "2012", "USA", "Dee, Dee, Eve", "3.9", "$ 1000000", "$ 500000", "4.0"),
    ("tt05", "2015", "USA", "Eve", "7.9", "EUR 2000000", "$ 499999", "6.0"),
    ("tt06", "2016", "USA", None, "5.0", "$ 3000000", None, "5.5"),
    ("tt07", "2017", "USA", None, "5.0", None, None, "6.0"),
    ("tt08", "1999", "USA", "Ann, Eve", "9.0", "$ 5000000", "$ 7000000", "9.0"),
    ("tt09", "2010", "France", "Ann, Bob", "7.0", "$ 4000000", "$ 8000000", "7.0"),
    ("tt10", "TV Movie 2019", "USA", "Bob, Cy", "6.5", None, None, "6.5"),
    ("tt11", "2018", "USA", "Ann, Cy", "8.5", "$ 200000000", None, None),
    ("tt12", "2019", "USA", "Flo, Gus", "6.1", None, None, "6.2"),
]

# person_id, name in people (None: no people row), titles credited
CREDITS = [
    ("nm1", "Ann", ["tt01", "tt02", "tt08", "tt09", "tt11"]),
    ("nm2", "Bob", ["tt01", "tt02"]),
    ("nm3", "Dee", ["tt03", "tt03", "tt04"]),
    ("nm4", "Hal, Jr.", ["tt08"]),
    ("nm5", "Ann", ["tt08"]),
    ("nm9", None, ["tt08"]),
]


def _movie_row(title_id, year_raw, country, cast_raw, score, budget_raw, income_raw):
    values = {name: None for name in MOVIES_SCHEMA.names}
    values.update(title_id=title_id, title=f"Film {title_id}", year_raw=year_raw, genre="Drama", country=country,
                  cast_raw=cast_raw, score=score, budget_raw=budget_raw, income_raw=income_raw)
    return tuple(values[n] for n in MOVIES_SCHEMA.names)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    movies = spark.createDataFrame([_movie_row(*f[:7]) for f in FILMS], MOVIES_SCHEMA)
    ratings = spark.createDataFrame([(f[0], f[7], "100", None, None) for f in FILMS if f[7] is not None],
                                    RATINGS_SCHEMA)
    credits = spark.createDataFrame(
        [(t, i + 1, pid, "actor", None, None) for pid, _, titles in CREDITS for i, t in enumerate(titles)],
        CREDITS_SCHEMA)
    people = spark.createDataFrame(
        [(pid, name, None, None, None, None, None, None) for pid, name, _ in CREDITS if name is not None],
        PEOPLE_SCHEMA)
    return {"movies": movies, "ratings": ratings, "credits": credits, "people": people}
