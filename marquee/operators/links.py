"""Sums over the links between titles and people, for methods that repeat them many times.

The links are dealt once into blocks of titles and stay there. People are kept in blocks of their own, each with the
numbers of its people and the list of those that every block of titles asks for. A round therefore sends bare numbers: one
from each person to each block of titles that has them, and one back, whatever the number of titles in between.
A person on a tenth of all titles costs no more than one number for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

#: Links in a block of titles, on average.
LINKS_PER_BLOCK = 250_000


def title_blocks(links: DataFrame, n: int) -> RDD:
    """``links`` (title, person: long, no pair twice) in ``n`` blocks by title.

    A block has the places of title and person of each link, its people ordered by their own block, where each of those
    blocks starts, and for each person the titles and the links to others.
    """
    def packed(titles: list[np.ndarray], people: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        title, person = np.concatenate(titles), np.concatenate(people)
        order = np.argsort(title % n, kind="stable")
        blocks, starts = np.unique((title % n)[order], return_index=True)
        ends = [*starts[1:], len(order)]
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(blocks, pa.int64()),
            "titles": [title[order[a:z]].tobytes() for a, z in zip(starts, ends)],
            "people": [person[order[a:z]].tobytes() for a, z in zip(starts, ends)]})

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        titles, people, size = [], [], 0
        for batch in batches:
            titles.append(batch.column(0).to_numpy())
            people.append(batch.column(1).to_numpy())
            size += batch.num_rows
            if size >= 8 * LINKS_PER_BLOCK:
                yield from packed(titles, people)
                titles, people, size = [], [], 0
        if size:
            yield from packed(titles, people)

    def built(parts) -> tuple:
        parts = list(parts)
        titles = np.concatenate([np.frombuffer(t, np.int64) for t, _ in parts])
        people = np.concatenate([np.frombuffer(p, np.int64) for _, p in parts])
        _, title, sizes = np.unique(titles, return_inverse=True, return_counts=True)
        ids, person = np.unique(people, return_inverse=True)
        order = np.argsort(ids % n, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ids, person = ids[order], place[person]
        shared = np.bincount(person, sizes[title] - 1, len(ids))
        return (title.astype(np.int32), person.astype(np.int32), np.searchsorted(ids % n, np.arange(n + 1)), ids,
                np.bincount(person, minlength=len(ids)), shared)

    rows = links.select("title", "person").mapInArrow(dealt, "block long, titles binary, people binary").rdd
    return rows.map(lambda r: (r[0], (bytes(r[1]), bytes(r[2])))).groupByKey(n).mapValues(built)


def people_blocks(titles: RDD, n: int) -> RDD:
    """Blocks of people: ids, titles and links to others of each, and the places of those that each block of titles has."""
    def told(block: tuple) -> Iterator[tuple]:
        source, (_, _, cuts, ids, degree, shared) = block
        for to in np.flatnonzero(np.diff(cuts)).tolist():
            some = slice(cuts[to], cuts[to + 1])
            yield to, (source, ids[some], degree[some], shared[some])

    def built(parts) -> dict:
        parts = sorted(parts, key=lambda x: x[0])
        ids, place = np.unique(np.concatenate([x[1] for x in parts]), return_inverse=True)
        cuts = np.cumsum([len(x[1]) for x in parts])[:-1]
        return {"ids": ids, "degree": np.bincount(place, np.concatenate([x[2] for x in parts])),
                "shared": np.bincount(place, np.concatenate([x[3] for x in parts])),
                "asked": list(zip([x[0] for x in parts], np.split(place.astype(np.int32), cuts)))}

    return titles.flatMap(told).groupByKey(n).mapValues(built)


def summed_over_titles(people: RDD, titles: RDD, n: int, value: Callable[[dict], np.ndarray],
                       then: Callable[[dict, np.ndarray], dict], kind: type = np.float64) -> RDD:
    """``people`` after ``then(block, sums)``: for each person, the sum of ``value`` over everyone on each of their titles.

    People count themselves, once for each title. Numbers are sent as ``kind`` and added as doubles.
    """
    def sent(item: tuple) -> Iterator[tuple]:
        source, block = item
        values = value(block).astype(kind)
        for to, places in block["asked"]:
            yield to, (source, values[places])

    def answered(item: tuple) -> Iterator[tuple]:
        source, (blocks, received) = item
        for title, person, cuts, *_ in blocks:
            values = np.concatenate([v for _, v in sorted(received, key=lambda x: x[0])])
            sums = np.bincount(person, np.bincount(title, values[person])[title], len(values)).astype(kind)
            for to in np.flatnonzero(np.diff(cuts)).tolist():
                yield to, (source, sums[cuts[to]:cuts[to + 1]])

    def gathered(item: tuple) -> dict:
        (block,), received = item
        sums = np.zeros(len(block["ids"]))
        answers = dict(received)
        for source, places in block["asked"]:
            sums[places] += answers[source]  # no place comes twice in one list
        return then(block, sums)

    answers = titles.cogroup(people.flatMap(sent).partitionBy(n), n).flatMap(answered).partitionBy(n)
    return people.cogroup(answers, n).mapValues(gathered)
