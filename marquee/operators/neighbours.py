"""Cast-overlap neighbour search: for each query cast, the catalogue films sharing most names.

Overlap is the size of the multiset intersection of two name lists (a name twice on both
sides counts twice). For every query the search returns the ``k`` catalogue rows with the
highest overlap (> 0), ties broken by title id and then rating, leaving out the query's
excluded title. Results are exact.

How it scales
-------------
The catalogue is first folded into *entries*: distinct (title_id, rating, cast) with a
multiplicity, so repeated rows cost nothing extra. A cast becomes a sorted set of tokens, one for each
name and occurrence, and every token is a key under which the entry is listed. Queries meet the entries
of their keys in batches of keys, one task each, and send on the best ``k`` of each key as plain numbers
(see ``marquee.operators.shared_tokens``). What is shuffled thus grows with the number of billed names, not with the pairs.

Under a key, rows carry only the tokens that come after it. A pair is then counted in full under the first token
that it shares, and too low under the others, so the highest count of a pair is the true one.

A task can't hold a name on a large part of all films. Keys with more entries than a fixed share of all listed rows
(and than ``wide``) therefore list only those of their first ``k + 1`` titles, and lead on to longer keys, of one
more token each, until no key is wide. That is exact because all titles listed under a key share all of its
tokens with the query: a film whose shared tokens are themselves a wide key, and which is not among the first titles, is
outranked by all of them. Every other film is found under a longer key. Tokens of few entries come first in
the order, so films that share one are found under it, and longer keys are made of wide tokens alone. Keys never get
longer than the longest cast, so the search ends by itself.

Time still grows with the pairs of films that share two names or more, which a task counts but never stores whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import balanced_join
from marquee.operators.shared_tokens import PLACES, best_entries
from marquee.session import cut_lineage

ENTRY_COLUMNS = ["ekey", "title_id", "rating", "mult"]
#: Rows of queries and entries that a task ranks at once, about.
BATCH = 50_000
#: Only keys with more than this part of all listed rows may be wide, so there are fewer than this many, whatever the data.
WIDE_SHARE = 500


@dataclass(frozen=True)
class SearchSettings:
    """``k`` places per query; ``wide`` is the least number of entries above which a key leads on to longer ones."""

    k: int = 10
    wide: int = 1000


def name_tokens(names: Column) -> Column:
    """A sorted 64-bit hash for each name and its occurrence number, as in a#1, a#2, b#1 for [a, b, a].

    The multiset intersection of two name lists is then the plain set intersection of their tokens.
    """
    clean = F.filter(names, lambda x: x.isNotNull())
    return F.array_sort(F.transform(clean, lambda n, i: F.xxhash64(
        n, F.size(F.filter(F.slice(clean, 1, i + 1), lambda y: y == n)))))


def catalogue_entries(catalogue: DataFrame, names: Callable[[Column], Column], copies: str | None = None) -> DataFrame:
    """Fold catalogue rows into entries: (ekey, title_id, rating, cast_raw, mult, tokens), stored for reuse.

    Identical rows behave identically in every ranking, so they are kept once with a count.
    ``names`` turns the cast text into the name list behind the tokens; ``copies`` names a column of
    the catalogue that says how many rows each one stands for.
    ``ekey`` is a 64-bit hash of the row; the title id and rating travel with it, so two
    entries can only be confused when they share title, rating and a 64-bit hash.
    """
    grouped = catalogue.groupBy("title_id", "rating", "cast_raw").agg(F.sum(F.col(copies) if copies else F.lit(1)).alias("mult"))
    return cut_lineage(grouped.select(F.xxhash64("title_id", "rating", "cast_raw").alias("ekey"), "title_id", "rating", "cast_raw",
                                      F.col("mult").cast("bigint").alias("mult"), name_tokens(names(F.col("cast_raw"))).alias("tokens")))


def first_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """The given columns once for each token of a row, as a key that holds that one token."""
    return rows.select(*columns, "tokens", F.explode("tokens").alias("key")).withColumn("held", F.array("key"))


def _later_tokens() -> Column:
    """The tokens of a row that come after those of its key."""
    return F.filter("tokens", lambda t: t > F.element_at("held", -1))


def _longer_keys(rows: DataFrame) -> DataFrame:
    """Every row once for each later token added to its key; ``key`` is a hash of the tokens held."""
    return rows.withColumn("_t", F.explode(_later_tokens())).withColumn("held", F.concat("held", F.array("_t"))).drop("_t").withColumn(
        "key", F.xxhash64("held"))


def _wide_keys(listed: DataFrame, settings: SearchSettings) -> DataFrame:
    """The keys with more than ``wide`` entries, stored. There are less than a ``wide``-th as many of them as of entries."""
    return cut_lineage(listed.groupBy("key").agg(F.count(F.lit(1)).alias("b")).where(F.col("b") > settings.wide).select("key"))


def _marked(token: Column, is_wide: Column) -> Column:
    """The token with its first bit telling whether it is wide, so that wide tokens come last in a sorted list."""
    return F.when(is_wide, token.bitwiseAND(F.lit(2**63 - 1))).otherwise(token.bitwiseOR(F.lit(-(2**63))))


def _wide_last(rows: DataFrame, wide: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with their tokens marked and sorted anew. The few wide tokens are compared with each row where it is."""
    all_wide = F.broadcast(wide.agg(F.collect_list("key").alias("wide")))
    rare = F.transform(F.array_except("tokens", "wide"), lambda t: _marked(t, F.lit(False)))
    common = F.transform(F.array_intersect("tokens", "wide"), lambda t: _marked(t, F.lit(True)))
    return rows.crossJoin(all_wide).select(*columns, F.array_sort(F.concat(rare, common)).alias("tokens"))


def _part(rows: DataFrame) -> list[str]:
    """The column ``part``, if the rows have one (see ``candidate_pairs``)."""
    return [c for c in rows.columns if c == "part"]


def _shortened(listed: DataFrame, wide: DataFrame, k: int) -> DataFrame:
    """``listed`` with only the entries of the first ``k + 1`` titles of each wide key, in each part.

    The rank filter lets Spark cut every key down inside each task before the shuffle, so a key on millions of
    films sends only a few rows per task.
    """
    rank = F.dense_rank().over(Window.partitionBy("key", *_part(listed)).orderBy("title_id"))
    first = listed.join(F.broadcast(wide), "key", "left_semi").withColumn("_r", rank).where(F.col("_r") <= k + 1).drop("_r")
    return listed.join(F.broadcast(wide), "key", "left_anti").unionByName(first)


def _numbered_entries(entries: DataFrame, k: int) -> DataFrame:
    """The entries with their ``place`` in the order of ranks, stored.

    Of entries with equal tokens only those of the first ``k + 1`` titles of each part are kept, as they outrank the others for every query.
    """
    rank = F.dense_rank().over(Window.partitionBy("tokens", *_part(entries)).orderBy("title_id"))
    first = entries.where(F.size("tokens") > 0).withColumn("_r", rank).where(F.col("_r") <= k + 1).drop("_r")
    return cut_lineage(first.orderBy("title_id", "rating", "ekey").withColumn("place", F.monotonically_increasing_id()))


def _numbered_queries(queries: DataFrame) -> DataFrame:
    """The queries with a number ``query`` for each row and ``asker`` for each ``qid``, stored."""
    return cut_lineage(queries.withColumn("asker", F.xxhash64("qid"))).withColumn("query", F.monotonically_increasing_id())


def _best_under_keys(asked: DataFrame, listed: DataFrame, k: int, others: Column, level: int = 1) -> DataFrame:
    """(query, best): the best ``k`` entries under each key of a query, as numbers (see ``marquee.operators.shared_tokens``).

    ``others`` are the tokens of a row that count besides those of its key.

    Keys are gathered into batches of about ``BATCH`` rows, and each batch is ranked in one task. The queries of a key
    with more than that are divided.
    """
    counts = asked.groupBy("key").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") > BATCH)
    many = F.broadcast(cut_lineage(counts.select("key", F.ceil(F.col("a") / BATCH).alias("slices"))))
    batches = 1 + (asked.count() + listed.count()) // BATCH
    slices = F.coalesce("slices", F.lit(1))

    def batched(rows: DataFrame, own: Column, *columns: Column) -> DataFrame:
        parted = rows.join(many, "key", "left").withColumn("slice", own)
        key = F.when(F.col("slices").isNull(), F.col("key")).otherwise(F.xxhash64("key", "slice")).alias("key")
        rows = parted.select(key, *columns, *_part(rows), others.alias("others"))
        return rows.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(batches))).groupBy("batch")

    # No title has the number of a missing one: a hash of nothing is the seed, 42.
    queries = batched(asked, F.pmod("query", slices), F.col("query"), F.xxhash64("exclude").alias("exclude"))
    films = batched(listed, F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)), F.col("place"),
                    F.xxhash64("title_id").alias("title"))

    def ranked(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_entries(left, right, k, level)

    return queries.cogroup(films).applyInArrow(ranked, "query long, best array<long>")


def _merged(found: DataFrame, queries: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """(asker, qid, ekey, title_id, rating, mult, overlap, ranked): the best ``k`` entries of every query over all its keys.

    An entry found under several keys counts with its highest overlap, which comes first. Up to the end, rows carry numbers
    in place of ids: ``asker`` stands for ``qid``, and the order of ``ranked`` is that of the ranks.
    """
    every = found.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("best"))).alias("every")).withColumn(
        "places", F.transform("every", lambda b: b.bitwiseAND(F.lit(2**PLACES - 1))))
    first = F.transform(F.slice(F.array_distinct("places"), 1, k), lambda p: F.get("every", F.array_position("places", p) - 1))
    best = every.select("query", first.alias("best")).join(queries.select("query", "asker"), "query")
    # The outer kind spares a filter that would merge all lists once more to see if they are empty; the join drops its nulls.
    rows = best.select("asker", F.explode_outer("best").alias("ranked"))
    askers = queries.select("asker", "qid").dropDuplicates(["asker"])
    place = F.col("ranked").bitwiseAND(F.lit(2**PLACES - 1))
    return rows.join(entries.select("place", *ENTRY_COLUMNS), place == F.col("place")).join(askers, "asker").select(
        "asker", "qid", *ENTRY_COLUMNS, (-F.shiftright("ranked", PLACES)).cast("int").alias("overlap"), "ranked")


def overlaps(asked: DataFrame, listed: DataFrame, counts: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
    """(qid, ekey, title_id, rating, mult, overlap) for queries and entries under each key of both.

    ``wanted`` tests the tokens that a pair shares; ``counts`` has the rows of each side for every
    key (see ``marquee.operators.joins``). The excluded title is left out.
    """
    asked = asked.select("key", "qid", "exclude", F.col("tokens").alias("asked"))
    pairs = balanced_join(asked, listed, "key", counts).where(F.col("exclude").isNull() | (F.col("title_id") != F.col("exclude")))
    # As a generated row, the common tokens are found once for each pair, however often they are used.
    common = F.explode(F.array(F.array_intersect("asked", "tokens"))).alias("common")
    return pairs.select("qid", *ENTRY_COLUMNS, "key", common).where(wanted(F.col("common"))).select(
        "qid", *ENTRY_COLUMNS, F.size("common").alias("overlap"))


def candidate_pairs(entries: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """(qid, ekey, title_id, rating, mult, overlap) for candidate entries of each query.

    ``queries`` has ``qid`` (any type), ``tokens`` (see ``name_tokens``) and ``exclude`` (a title id
    or NULL). The candidates hold every entry that can be in a query's top ``k``, once and with its
    exact overlap (> 0); the excluded title is already removed. ``top_neighbours`` also needs the numbers that come with them.

    If both tables have a column ``part`` (a number), queries meet only the entries of other parts than their own.
    """
    listings = entries.agg(F.sum(F.size("tokens"))).first()[0] or 0
    settings = replace(settings, wide=max(settings.wide, min(listings // WIDE_SHARE, BATCH)))
    wide = _wide_keys(first_keys(entries), settings)
    entries = _numbered_entries(_wide_last(entries, wide, *ENTRY_COLUMNS, *_part(entries)), settings.k)
    queries = _numbered_queries(_wide_last(queries, wide, "qid", "exclude", *_part(queries)))
    listed, asked = first_keys(entries, "place", "title_id", *_part(entries)), first_keys(queries, "query", "exclude", *_part(queries))
    wide = wide.select(_marked(F.col("key"), F.lit(True)).alias("key"))
    found, level = None, 1
    while True:
        best = _best_under_keys(asked, _shortened(listed, wide, settings.k), settings.k, _later_tokens(), level)
        found = best if found is None else found.union(best)
        listed = cut_lineage(_longer_keys(listed.join(F.broadcast(wide), "key", "left_semi")))
        asked = cut_lineage(_longer_keys(asked.join(F.broadcast(wide), "key", "left_semi")))
        if listed.isEmpty() or asked.isEmpty():
            return _merged(found, queries, entries, settings.k)
        wide = _wide_keys(listed, settings)
        level += 1


def top_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """The top ``k`` catalogue rows per query: (qid, ekey, title_id, rating, mult, overlap, take, start).

    Ordered by overlap (high first), title id, rating, as the numbers ``ranked`` are. An entry standing for several
    identical rows fills ``take`` of the ``k`` places, starting at place ``start`` (1-based).
    """
    earlier = Window.partitionBy("asker").orderBy("ranked").rowsBetween(Window.unboundedPreceding, -1)
    placed = candidates.withColumn("_before", F.coalesce(F.sum("mult").over(earlier), F.lit(0)))
    return (placed.where(F.col("_before") < k)
            .select("qid", "ekey", "title_id", "rating", "mult", "overlap",
                    F.least(F.col("mult"), F.lit(k) - F.col("_before")).cast("int").alias("take"),
                    (F.col("_before") + 1).cast("int").alias("start")))


def neighbour_rows(top: DataFrame) -> DataFrame:
    """One row per neighbour place: the ``take`` copies of each entry, with their rank."""
    return top.select("*", F.explode(F.sequence(F.lit(0), F.col("take") - 1)).alias("_i")).select(
        "qid", "ekey", "title_id", "rating", "overlap", (F.col("start") + F.col("_i")).cast("int").alias("rank"))


def predictions(top: DataFrame) -> DataFrame:
    """(qid, n_neighbours, rating_sum) per query that has neighbours; the sum is exact."""
    return top.groupBy("qid").agg(
        F.sum("take").cast("int").alias("n_neighbours"),
        F.sum(F.col("rating") * F.col("take")).alias("rating_sum"))


def search(entries: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """Top-``k`` neighbours of every query (see ``top_neighbours`` for the columns)."""
    return top_neighbours(candidate_pairs(entries, queries, settings), settings.k)


def approximate_search(entries: DataFrame, queries: DataFrame, k: int = 10, wide: int = 20) -> DataFrame:
    """Likely top-``k`` neighbours: as ``search``, but without the longer keys.

    A query meets every entry that shares a name of at most ``wide`` entries with it, and of names on more than that
    only the first titles. Films that share nothing but such names may be missed. Overlaps are exact.
    """
    entries = _numbered_entries(entries.select(*ENTRY_COLUMNS, "tokens"), k)
    queries = _numbered_queries(queries.select("qid", "exclude", "tokens"))
    listed, asked = first_keys(entries, "place", "title_id"), first_keys(queries, "query", "exclude")
    # A film is not found under every name that it shares, so each key counts all other names.
    every = F.array_except("tokens", "held")
    found = _best_under_keys(asked, _shortened(listed, _wide_keys(listed, SearchSettings(k, wide)), k), k, every)
    return top_neighbours(_merged(found, queries, entries, k), k)
