"""Removing lines that appeared before, exactly or with one word changed.

Two lines are alike when they have the same words, or when both have at least five and their edit
distance, counted in words, is one: a word added, removed or replaced. A line goes if any earlier line
in document order is alike. Lines without words stay.

Every long line that can have a partner emits its deletion neighbourhood: keys for the whole line and
for each line with one word left out, with and without the place of that word. These keys are
quick to make for long lines but ignore some of the order of words, so variants that share one are keyed
again by all their words. Only the earliest line of a key is a partner for the others, so common
lines cost one row per occurrence and never all pairs, and a comparison of words confirms each
partner. Most lines can't have a partner, as one changed word leaves the first or the last half
of a line as it was: lines whose halves are found nowhere else emit nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import bind, words
from marquee.session import cut_lineage


@dataclass(frozen=True)
class LineSettings:
    """Shorter lines go only if all their words repeat. ``broadcast_rows`` is the size up to which a counted list
    of line keys is sent to all executors instead of shuffling the texts to it."""

    least_words: int = 5
    broadcast_rows: int = 1_000_000


def _lines(docs: DataFrame, least_words: int = 1) -> DataFrame:
    """(doc_id, text_key, line_no, line_key, ws) for the lines of at least so many words."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.select("doc_id", "text_key", "line_no", words(F.col("line")).alias("ws")).where(
        F.size("ws") >= least_words).withColumn("line_key", F.xxhash64("ws"))


def _half_keys(ws: Column) -> Column:
    """Keys of which two lines share one if they are alike: the words at both ends, up to the half.

    Their number is a power of two, so that it rarely differs between lengths one apart.
    """
    keys = []
    for extra in (0, 1):
        half = F.pow(F.lit(2.0), F.floor(F.log2((F.size(ws) + extra) / 2))).cast("int")
        keys += [F.xxhash64(F.lit(0), F.slice(ws, 1, half)), F.xxhash64(F.lit(1), F.slice(ws, -half, half))]
    return F.array_distinct(F.array(*keys))


WHOLE, SHORTENED, REPLACED = 0, 1, 2


def deletion_keys(ws: Column) -> Column:
    """(key, role, place) of a line and of all lines made by leaving out the word at a place.

    A whole line matches a shortened one, and two lines match where the same place is left out. For
    the latter a key combines the hashes of all words with their places, less one. Shortening
    moves places, so its keys combine the hashes of all pairs of neighbouring words, and a word is left out by
    replacing two pairs with one; the pairs at both ends hold a zero. Lines that arrange the same
    pairs differently share such keys too; ``whole_key`` tells them apart.
    """
    zero = F.lit(0).cast("long")

    def key(pairs: Column, words_left: Column, place: Column, role: int) -> Column:
        at = place if role == REPLACED else F.lit(-1)
        return F.struct(F.xxhash64(pairs, words_left, at).alias("key"), F.lit(role).alias("role"), place.alias("place"))

    def of(hs: Column) -> Column:
        def at(i): return F.coalesce(F.when(i >= 0, F.get(hs, i)), zero)
        ends = F.concat(F.transform(hs, lambda h, i: F.xxhash64(at(i - 1), h)), F.array(F.xxhash64(at(F.size(hs) - 1), zero)))
        whole = F.aggregate(ends, zero, lambda total, p: total.bitwiseXOR(p))

        def shortened(pairs: Column) -> Column:
            return F.transform(hs, lambda h, i: pairs.bitwiseXOR(F.xxhash64(at(i - 1), h)).bitwiseXOR(F.xxhash64(h, at(i + 1)))
                               .bitwiseXOR(F.xxhash64(at(i - 1), at(i + 1))))

        placed = F.transform(hs, lambda h, i: F.xxhash64(h, i))
        others = bind(placed, lambda ps: bind(F.aggregate(ps, zero, lambda total, p: total.bitwiseXOR(p)),
                                              lambda every: F.transform(ps, lambda p: every.bitwiseXOR(p))))
        n = F.size(hs)
        return bind(whole, lambda pairs: bind(shortened(pairs), lambda left: F.concat(
            F.array(key(pairs, n, F.lit(-1), WHOLE)),
            # Leaving out any of several equal words in a row gives the same line.
            F.filter(F.transform(left, lambda p, i: key(p, n - 1, i, SHORTENED)),
                     lambda v, i: ~F.get(hs, i).eqNullSafe(at(i - 1)) | (i == 0)),
            F.transform(others, lambda p, i: key(p, n, i, REPLACED)))))

    return bind(F.transform(ws, lambda w: F.xxhash64(w)), of)


def whole_key(ws: Column, role: Column, place: Column) -> Column:
    """The key of a variant by all its words in order."""
    left = F.when(role == WHOLE, ws).otherwise(F.concat(F.slice(ws, 1, place), F.slice(ws, place + 2, F.size(ws))))
    return F.xxhash64(left, F.when(role == REPLACED, place))


def alike(a: Column, b: Column) -> Column:
    """True if the edit distance of two lists of words is at most one."""
    def common(x: Column, y: Column) -> Column:
        """Number of equal words from the start."""
        differs = F.array_position(F.transform(x, lambda w, i: ~w.eqNullSafe(F.get(y, i))), True)
        return F.when(differs > 0, differs - 1).otherwise(F.size(x))

    longer = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (common(a, b) + common(F.reverse(a), F.reverse(b)) >= longer - 1)


def _join_small(large: DataFrame, small: DataFrame, on: list[str], how: str, rows: int) -> DataFrame:
    """Join with ``small`` sent to all executors if its count allows, and by a shuffle beyond that."""
    return large.join(F.broadcast(small) if small.count() <= rows else small, on, how)


def repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """(doc_id, text_key, lines): numbers, from 0, of the lines to remove from each document that has any.

    Documents are in order of their ids. Null texts have no lines. Rows equal in id and text are
    one document; ``text_key`` tells apart different texts with one id.
    """
    docs = docs.select("doc_id", "text")
    ends = F.when(F.size("ws") >= settings.least_words, _half_keys(F.col("ws")))
    places = cut_lineage(_lines(docs).select(
        F.struct("doc_id", "text_key", "line_no").alias("place"), "line_key", ends.alias("halves")))
    firsts = places.groupBy("line_key").agg(F.min("place").alias("first"), F.max("place").alias("last"))

    halves = places.select("line_key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low < high")
    candidates = cut_lineage(halves.join(shared.select("half"), "half").select("line_key").distinct())
    texts = _join_small(_lines(docs, settings.least_words).select("line_key", "ws"), candidates, ["line_key"], "left_semi",
                        settings.broadcast_rows).dropDuplicates(["line_key"])
    texts = cut_lineage(texts.join(firsts.select("line_key", "first"), "line_key"))

    quick = texts.select("line_key", F.inline(deletion_keys(F.col("ws"))))
    met = quick.groupBy("key").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low < high")
    variants = cut_lineage(quick.join(met.select("key"), "key").select("line_key", "role", "place").join(texts, "line_key").select(
        "line_key", "first", "role", whole_key(F.col("ws"), F.col("role"), F.greatest("place", F.lit(0))).alias("key")))

    def earliest(role: int) -> Column:
        return F.min(F.when(F.col("role") == role, F.struct("first", "line_key")))

    keys = variants.groupBy("key").agg(earliest(WHOLE).alias("whole"), earliest(SHORTENED).alias("shortened"),
                                       earliest(REPLACED).alias("replaced"), F.min("line_key").alias("low"),
                                       F.max("line_key").alias("high")).where("low < high")
    partner = F.when(F.col("role") == WHOLE, F.col("shortened")).when(F.col("role") == SHORTENED, F.col("whole")).otherwise(F.col("replaced"))
    partners = (variants.join(keys, "key").select("line_key", "first", partner.alias("partner"))
                .where(F.col("partner.first") < F.col("first"))
                .groupBy("line_key").agg(F.min("partner")["line_key"].alias("partner")))
    other = texts.select(F.col("line_key").alias("partner"), F.col("ws").alias("partner_ws"))
    near = texts.join(partners, "line_key").join(other, "partner").where(alike(F.col("ws"), F.col("partner_ws"))).select(
        "line_key", F.lit(True).alias("near"))

    decided = firsts.join(near, "line_key", "left").where(F.col("near") | (F.col("first") < F.col("last")))
    gone = places.select("place", "line_key").join(decided, "line_key").where(F.col("near") | (F.col("place") > F.col("first")))
    return gone.groupBy("place.doc_id", "place.text_key").agg(F.sort_array(F.collect_set("place.line_no")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of their texts; all rows and columns stay."""
    gone = cut_lineage(repeated_lines(docs, settings)).select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"), F.col("lines").alias("gone_lines"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("row.text") == F.col("gone_key"))
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone_lines", i))
    text = F.when(F.col("gone_id").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return whole.join(gone, same, "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
