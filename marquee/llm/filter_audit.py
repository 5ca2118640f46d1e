"""How filters interact: what each of them removes, in any order, and what it costs.

For every part of the data and every range of ids, each filter has a posting list, the sorted places of the rows
that fail it. What a filter removes after others is the difference of its list and the union of theirs. Unions and
differences are merges of all lists at once that gallop: from one entry to the next one of interest in
steps that double, copying whole stretches. Ranges hold different rows, so the sizes found in each add
up, and no list ever covers more than one batch of rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import permutations
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def gallop(places: list[int], value: float, at: int) -> int:
    """The first index from ``at`` whose entry isn't below ``value``."""
    if at >= len(places) or places[at] >= value:
        return at
    step = 1
    while at + step < len(places) and places[at + step] < value:
        at += step
        step *= 2
    return bisect_left(places, value, at + 1, min(at + step, len(places)))


def union(lists: list[list[int]]) -> list[int]:
    """The entries of any of the sorted lists, each once."""
    found: list[int] = []
    at = [0] * len(lists)
    while True:
        heads = sorted((places[i], k) for k, (places, i) in enumerate(zip(lists, at)) if i < len(places))
        if not heads:
            return found
        least, k = heads[0]
        following = heads[1][0] if len(heads) > 1 else inf
        if least == following:  # another list has it too
            at[k] += 1
            continue
        end = gallop(lists[k], following, at[k])
        found += lists[k][at[k]:end]
        at[k] = end


def difference(places: list[int], others: list[list[int]]) -> list[int]:
    """The entries of a sorted list that none of the others has."""
    found: list[int] = []
    at, met = 0, [0] * len(others)
    while at < len(places):
        met = [gallop(other, places[at], i) for other, i in zip(others, met)]
        following = min((other[i] for other, i in zip(others, met) if i < len(other)), default=inf)
        end = gallop(places, following, at)
        found += places[at:end]
        at = end + (end < len(places) and places[end] == following)
    return found


def interaction_sizes(lists: list[list[int]], marks: list[list[int]]) -> Iterator[tuple[int, ...]]:
    """For each filter and each set of others applied before it: (filter, set, failing, gone, removed, marked ...).

    Filters are numbered by their place in ``lists`` and sets are sums of powers of two. ``gone`` rows fail
    a filter of the set, ``removed`` ones fail this filter and none of the set, and the rest counts the
    removed ones that each of ``marks`` has.
    """
    for before in range(1 << len(lists)):
        gone = union([places for k, places in enumerate(lists) if before >> k & 1])
        for k, places in enumerate(lists):
            if not before >> k & 1:
                removed = difference(places, [gone])
                yield k, before, len(places), len(gone), len(removed), *[
                    len(removed) - len(difference(removed, [mark])) for mark in marks]


def _true_places(column: pa.Array) -> list[int]:
    return pc.indices_nonzero(pc.fill_null(column, False)).to_pylist()


def audit_filters(rows: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``rows`` has ``doc_id``, ``part`` and a boolean column for each filter, true where a row fails it, and for each
    mark, true where a row is marked; null counts as false. The result counts within the part: ``kept``
    after the step, ``removed`` by it, ``redundant`` for those that fail the step's filter but went earlier,
    ``unique_fails`` for those that fail no other filter, ``<mark>_lost`` for marked rows removed, and ``shapley``,
    what the filter removes in all orders together. There are n! orders of n filters, each named by its filters
    in a row. Rows count each, with or without an id or one of their own.
    """
    counts = ["n_rows", "failing", "gone", "removed", *[f"{mark}_lost" for mark in marks]]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            sizes = []
            for part in pc.unique(table["part"]).to_pylist():
                own = table.filter(pc.equal(table["part"], part)).combine_chunks()
                lists, marked = ([_true_places(own[name].combine_chunks()) for name in names] for names in (filters, marks))
                sizes += [(part, k, before, own.num_rows, *found) for k, before, *found in interaction_sizes(lists, marked)]
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*sizes)], names)

    names = ["part", "filter", "before", *counts]
    ranges = rows.select("doc_id", "part", *filters, *marks).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    sizes = (ranges.mapInArrow(merge, "part string, " + ", ".join(f"{name} long" for name in names[1:]))
             .groupBy("part", "filter", "before").agg(*[F.sum(name).alias(name) for name in counts]))

    steps = [("".join(order), at + 1, filters.index(name), sum(1 << filters.index(f) for f in order[:at]))
             for order in permutations(filters) for at, name in enumerate(order)]
    orders = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    same_filter = Window.partitionBy("part", "filter")
    # The largest set is that of all other filters.
    return (sizes.withColumn("unique_fails", F.max_by("removed", "before").over(same_filter))
            .join(F.broadcast(orders), ["filter", "before"])
            .select("part", "filter_order", "step", (F.col("n_rows") - F.col("gone") - F.col("removed")).alias("kept"),
                    "removed", (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
                    *[f"{mark}_lost" for mark in marks], F.sum("removed").over(same_filter).alias("shapley")))


CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def failed_filters(docs: DataFrame, least_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2,
                   symbols: str = "#$%&*|") -> DataFrame:
    """(doc_id, source, few_words, repetitive, capitals, symbols, copied): which filters each document fails.

    They are: under ``least_words`` words; distinct words under so many percent of all; capitals A-Z over so many
    percent of all characters; any of the ASCII ``symbols``; a text that a document with a smaller id has too. Null
    texts count as empty. Documents without an id are no copies, nor are repeated rows of one id.
    Texts are compared by a hash of 128 bits.
    """
    docs = docs.select("doc_id", "source", "text")
    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", "source")}
    marks = symbols.encode("ascii")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = []
            for value in batch.column(2):
                text = value.as_py() or ""
                raw = text.encode()
                words = raw.split()
                found.append((len(words) < least_words, 100 * len(set(words)) < distinct_percent * len(words),
                              100 * (len(raw) - len(raw.translate(None, CAPITALS))) > capital_percent * len(text),
                              len(raw.translate(None, marks)) < len(raw), xxhash.xxh3_128_digest(raw)))
            columns = [pa.array(values) for values in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["doc_id", "source", "few_words", "repetitive", "capitals", "symbols", "text_key"]
    judged = cut_lineage(docs.mapInArrow(judge, f"doc_id {kinds['doc_id']}, source {kinds['source']}, few_words boolean, "
                                         "repetitive boolean, capitals boolean, symbols boolean, text_key binary"))
    # Joined by id and not by text, so that a text on a third of all rows is no common key.
    firsts = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "text_key", F.lit(True).alias("first"))
    return judged.join(firsts, ["doc_id", "text_key"], "left").select(
        *names[:-1], (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("copied"))
