"""Names linked to people and the clean data set, on hand-made cases."""

from __future__ import annotations

import re

from fixtures import _movie_row
from pyspark.sql import functions as F

from marquee.plans import clean_films, links
from marquee.sources import tables


def _films(spark, casts: list[tuple]):
    """Made-up films (title_id, cast_raw[, year])."""
    return spark.createDataFrame([_movie_row(t, (rest or ["2001"])[0], "USA", cast, "7", None, None) for t, cast, *rest in casts],
                                 tables.MOVIES_SCHEMA)


def _people(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, *[None] * 6) for row in rows], tables.PEOPLE_SCHEMA)


def _credits(spark, rows: list[tuple]):
    return spark.createDataFrame([(t, i, p, c, None, None) for i, (t, p, c) in enumerate(rows)], tables.CREDITS_SCHEMA)


def test_names_with_a_suffix(spark):
    casts = ["Ann Lee, Jr.", "Jr., Ann Lee", "Bo, Jr., Jr., Cy", "A, , Jr.", "Al, Jr.x, Jr", "", None, "Ann Lee, Jr., "]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(casts)), "i int, c string").orderBy("i").select(links.billed_names("c")).collect()]
    assert got == [["Ann Lee, Jr."], ["Jr.", "Ann Lee"], ["Bo, Jr., Jr.", "Cy"], ["A, Jr."], ["Al", "Jr.x", "Jr"], [], [], ["Ann Lee, Jr."]]


def test_links_follow_evidence(spark):
    people = _people(spark, [("nm1", "Ann Lee"), ("nm2", "Ann Lee"), ("nm3", "Ann Lee"), ("xx4", "Ann Lee"), ("nm5", "Ann Lee, Jr."),
                             ("nm6", "Bo"), ("nm7", "Cy"), ("nm8", "Cy")])
    movies = _films(spark, [("t1", "Ann Lee, Bo, Nobody"), ("t1", "Ann Lee"), ("t2", "Ann Lee, Jr., Cy"), ("t3", "Ann Lee, bo"), ("t4", None)])
    credits = _credits(spark, [("t1", "nm2", "actor"), ("t1", "nm2", "writer"), ("t1", "xx4", "actor"), ("t2", "nm7", None), ("t2", "nm8", "actor"),
                               ("t2", "nm1", "actor")])
    got = {(r.title_id, r.name): tuple(r)[2:] for r in links.link_cast_to_people_of(movies, credits, people).collect()}
    assert got == {("t1", "Ann Lee"): ("nm2", 1, "credit"), ("t1", "Bo"): ("nm6", 1, "name"), ("t1", "Nobody"): (None, 0, None),
                   ("t2", "Ann Lee, Jr."): ("nm5", 1, "name"), ("t2", "Cy"): (None, 2, "credit"), ("t3", "Ann Lee"): (None, 3, "name"),
                   ("t3", "bo"): (None, 0, None)}


def test_repeated_rows_change_no_link_and_people_are_grouped_once(spark):
    people = _people(spark, [("nm1", "Ann"), ("nm2", "Ann"), ("nm3", "Bo"), ("nm3", "Cy")])
    movies, credits = _films(spark, [("t1", "Ann, Bo"), ("t2", "Ann, Cy")]), _credits(spark, [("t1", "nm1", "actor"), ("t2", "nm3", None)])
    linked = links.link_cast_to_people_of(*(rows.union(rows) for rows in (movies, credits, people)))
    assert {tuple(r) for r in linked.collect()} == {("t1", "Ann", "nm1", 1, "credit"), ("t1", "Bo", "nm3", 1, "name"),
                                                    ("t2", "Ann", None, 2, "name"), ("t2", "Cy", "nm3", 1, "credit")}
    assert linked.count() == 4
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(title_id#\d+, name#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(title_id#\d+, name#\d+, person_id#\d+", plan)


def test_clean_data_set_in_four_steps(spark, scratch_dir):
    source, target = f"{scratch_dir}/raw", f"{scratch_dir}/clean"
    _films(spark, [("t1", "Ann", "2001"), ("t1", "Ann", " 2001"), ("t2", "Bo", "2001"), ("t2", "bo", "2002"), ("t2", "Bo", "soon")]).write.parquet(
        f"{source}/movies.parquet")
    spark.createDataFrame([("t1", "7", None, None, None), ("t1", "7.0", None, None, None), ("t2", "6.0", None, None, None),
                           ("t2", "6.1", None, None, None), ("t9", "5", None, None, None)], tables.RATINGS_SCHEMA).write.parquet(f"{source}/ratings.parquet")
    _people(spark, [("nm1", "Ann"), ("xx2", "broken")]).write.parquet(f"{source}/people.parquet")
    credits = _credits(spark, [("t1", "nm1", "actor"), ("t1", "nm3", "actor"), ("t9", "nm1", "actor"), ("t9", "xx2", "actor")])
    credits.union(credits.where("ordering = 0")).write.parquet(f"{source}/credits.parquet")
    clean_films.write_clean_dataset(spark, source, target)

    films = {r.title_id: r for r in spark.read.parquet(f"{target}/films").collect()}
    assert (films["t1"].year, float(films["t1"].rating), films["t1"].n_people, films["t1"].conflicts) == (2001, 7.0, 1, [])
    assert (films["t2"].year, films["t2"].cast_raw, films["t2"].n_people, films["t2"].conflicts) == (None, None, 0, ["year", "cast_raw", "rating"])
    kept = spark.read.parquet(f"{target}/credits")
    assert [(r.title_id, r.person_id) for r in kept.collect()] == [("t1", "nm1")] and kept.columns == credits.columns
    broken = spark.read.parquet(f"{target}/quarantine/credits")
    assert {(r.title_id, r.person_id, r.reason) for r in broken.collect()} == {
        ("t1", "nm3", "unknown person"), ("t9", "nm1", "unknown title"), ("t9", "xx2", "unknown title, unknown person")}
    assert [(r.title_id, r.reason) for r in spark.read.parquet(f"{target}/quarantine/ratings").collect()] == [("t9", "unknown title")]
    conflicts = spark.read.parquet(f"{target}/quarantine/conflicts").where(F.col("column") != "rating")
    assert {tuple(r) for r in conflicts.collect()} == {("t2", "year", "2001", 1), ("t2", "year", "2002", 1), ("t2", "cast_raw", "Bo", 2),
                                                       ("t2", "cast_raw", "bo", 1)}
