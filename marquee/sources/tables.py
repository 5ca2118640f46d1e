"""Declared schemas and readers for the film tables.

Every reader declares its schema instead of inferring it: inference costs an extra pass over
the files and silently changes types when a dirty value shows up. The raw film, rating and
person exports are text, so their columns stay strings here; typing happens in
``marquee.functions.parsing`` where a malformed value becomes NULL instead of failing the job.

Tables are stored one per name below a folder, as Parquet by default (``<folder>/<name>.parquet``)
or as quoted CSV with a header (``<folder>/<name>.csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


# The 22 columns of the raw film listing, in file order.
MOVIES_SCHEMA = T.StructType(_strings(
    "title_id", "title", "original_title", "year_raw", "date_published", "genre", "duration",
    "country", "language", "director", "writer", "production_company", "cast_raw",
    "description", "score", "votes", "budget_raw", "usa_income_raw", "income_raw",
    "metascore", "user_reviews", "critic_reviews"))

RATINGS_SCHEMA = T.StructType(_strings(
    "title_id", "rating", "total_votes", "mean_vote", "median_vote"))

CREDITS_SCHEMA = T.StructType([
    T.StructField("title_id", T.StringType(), True),
    T.StructField("ordering", T.IntegerType(), True),
    T.StructField("person_id", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("job", T.StringType(), True),
    T.StructField("characters", T.StringType(), True),
])

PEOPLE_SCHEMA = T.StructType(_strings(
    "person_id", "name", "birth_name", "height", "bio", "date_of_birth", "place_of_birth",
    "date_of_death"))

CAST_QUERIES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("cast_names", T.ArrayType(T.StringType(), True), True),
    T.StructField("exclude_id", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
])

RATING_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType(), True),
    T.StructField("title_id", T.StringType(), True),
    T.StructField("rating", T.StringType(), True),
    T.StructField("total_votes", T.LongType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "credits": CREDITS_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "cast_queries": CAST_QUERIES_SCHEMA,
    "rating_updates": RATING_UPDATES_SCHEMA,
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives below ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read quoted CSV with a header against a declared schema.

    Quotes inside fields are doubled (``""``), as spreadsheet exports write them; Spark's
    default backslash escape would split such fields in the wrong place. ``multi_line`` lets a
    quoted field hold newlines, at the price of reading each file in one task.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """Read one of the film tables by name with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(folder, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema, multi_line=multi_line)
    return spark.read.schema(schema).format(fmt).load(path)


def movies(spark: SparkSession, folder: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """The film listing. Descriptions may hold newlines, so CSV input is read multi-line."""
    return read_table(spark, folder, "movies", fmt, multi_line=multi_line)


def ratings(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, folder, "ratings", fmt)


def credits(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, folder, "credits", fmt)


def people(spark: SparkSession, folder: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Person records. Biographies may hold newlines, so CSV input is read multi-line."""
    return read_table(spark, folder, "people", fmt, multi_line=multi_line)


def cast_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cast_queries")


def rating_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_updates")
