"""CSV reading: quoted commas, doubled quotes, newlines in fields, short lines, stray rows."""

from __future__ import annotations

from pathlib import Path

from marquee.operators.films import named_people
from marquee.sources import sinks, tables


def test_people_csv_with_quotes_and_newlines(spark, scratch_dir):
    # Made-up person records; the second biography spans two lines and quotes a nickname.
    text = (
        "person_id,name,birth_name,height,bio,date_of_birth,place_of_birth,date_of_death\n"
        'nm001,"Hal, Jr.",Hal Senior,180,"Plain bio",1950-01-01,Town,\n'
        'nm002,"Ann ""Bo"" Lee",,,"Line one\nline two, with a comma",,,\n'
        "xx003,junk text,,,,,,\n"
        "nm004,Short\n"
    )
    folder = Path(scratch_dir)
    (folder / "people.csv").write_text(text)
    raw = tables.people(spark, str(folder), fmt="csv")
    got = {r.person_id: r.name for r in named_people(raw).collect()}
    assert got == {"nm001": "Hal, Jr.", "nm002": 'Ann "Bo" Lee', "nm004": "Short"}


def test_round_trip_through_csv(spark, scratch_dir):
    movies = spark.createDataFrame(
        [tuple(["tt1", "A, b", None] + [None] * 19), tuple(["tt2", 'Say "hi"', "2001"] + [None] * 19)],
        tables.MOVIES_SCHEMA)
    path = f"{scratch_dir}/movies.csv"
    sinks.write_table(movies, path, "csv")
    back = tables.movies(spark, scratch_dir, fmt="csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, movies.collect()))


def test_movies_csv_with_multiline_description(spark, scratch_dir):
    # Made-up listing rows; the first description runs over two lines and quotes a phrase.
    header = ",".join(tables.MOVIES_SCHEMA.names)
    first = ['tt1', 'A', 'A', '2001', '', 'Drama', '90', 'USA', 'English', '', '', '', '"Ann, Bob"',
             '"Line one,\nline ""two"""', '7.0', '10', '$ 100', '', '$ 200', '', '', '']
    second = ['tt2', 'B', 'B', '2002', '', 'Comedy', '80', 'UK', 'English', '', '', '', 'Cy',
              'plain', '6.0', '5', '', '', '', '', '', '']
    Path(scratch_dir, "movies.csv").write_text("\n".join([header, ",".join(first), ",".join(second)]) + "\n")
    rows = {r.title_id: r for r in tables.movies(spark, scratch_dir, fmt="csv").collect()}
    assert set(rows) == {"tt1", "tt2"}
    assert rows["tt1"].description == 'Line one,\nline "two"'
    assert rows["tt1"].cast_raw == "Ann, Bob" and rows["tt1"].income_raw == "$ 200"
