"""Ranks the entries of a few keys for the queries of the same keys, inside one task.

Entries are met through the tokens that they share with a query besides their key. Those that share the key alone are
ranked by title, so the first titles of each key stand for all of them, and no query is compared with every entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A ranked entry is one number, place - overlap * 2^48, so that plain order is rank: most shared tokens first, then place.
PLACES = 48
#: Pairs of queries and entries held in memory at once.
PAIRS = 2_000_000
#: Odd factor that keeps equal tokens of different keys apart.
_SPREAD = np.array([0x1E3779B97F4A7C15], np.int64)


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the rows, one after the other, and how many each row has."""
    lists = rows["others"]
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run, one run after the other."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())


def best_entries(asked: pa.Table, listed: pa.Table, k: int, held: int) -> pa.Table:
    """(query, best): the ``k`` best entries under the key of each query row, as ranked numbers.

    ``asked`` has ``key``, ``query``, ``exclude`` and ``others``; ``listed`` has ``key``, ``place``, ``title`` and ``others``, the
    tokens that count besides the ``held`` ones of the key. Entries of one title have places next to each other.
    With a column ``part`` in both, queries meet only the entries of other parts.
    """
    parted = "part" in listed.column_names
    key, place = listed["key"].to_numpy(), listed["place"].to_numpy()
    part = listed["part"].to_numpy() if parted else np.zeros(len(key), np.int64)
    order = np.lexsort((place, part, key))
    key, part, place, title = key[order], part[order], place[order], listed["title"].to_numpy()[order]
    keys, first, size = np.unique(key, return_index=True, return_counts=True)
    asked = asked.filter(pa.array(np.isin(asked["key"].to_numpy(), keys)))
    if not len(asked):
        return pa.table({"query": pa.array([], pa.int64()), "best": pa.array([], pa.list_(pa.int64()))})
    of_entry, of_query = np.repeat(np.arange(len(keys)), size), np.searchsorted(keys, asked["key"].to_numpy())

    # The entries of the first k + 1 titles of each key and part: enough, whichever title and part are left out.
    begins = np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1]))
    number = np.cumsum(begins | np.append(True, title[1:] != title[:-1]))
    heads = np.flatnonzero(number - number[begins][np.cumsum(begins) - 1] <= k)
    head, first = np.bincount(of_entry[heads], minlength=len(keys)), np.searchsorted(heads, first)

    # The entries that share another token with a query lie in one run for each of its tokens.
    values, length = _tokens(listed)
    row = np.repeat(np.argsort(order), length)
    values = values ^ (of_entry[row] * _SPREAD)
    by_value = np.argsort(values)
    values, row = values[by_value], row[by_value]
    wanted, length = _tokens(asked)
    wanted = wanted ^ (np.repeat(of_query, length) * _SPREAD)
    start = np.searchsorted(values, wanted)
    found = np.searchsorted(values, wanted, "right") - start
    end = np.append(0, np.cumsum(length))

    exclude, n = asked["exclude"].to_numpy(), len(place)
    pairs = head[of_query] + np.diff(np.append(0, np.cumsum(found))[end])
    cuts = np.flatnonzero(np.diff(np.cumsum(pairs) // PAIRS)) + 1
    best, sizes = [], []
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(asked))):
        own, group = slice(end[a], end[b]), of_query[a:b]
        alone = np.repeat(np.arange(b - a), head[group]) * n + heads[_runs(first[group], head[group])]
        more = np.repeat(np.repeat(np.arange(b - a), length[a:b]), found[own]) * n + row[_runs(start[own], found[own])]
        # Each pair once, with the number of its tokens besides the key.
        pair = np.sort(np.concatenate([alone * 2, more * 2 + 1]))
        once = np.flatnonzero(np.append(True, pair[1:] >> 1 != pair[:-1] >> 1))
        shared = np.add.reduceat(pair & 1, once) + held
        query, entry = np.divmod(pair[once] >> 1, n)
        kept = title[entry] != exclude[a:b][query]
        if parted:
            kept &= part[entry] != asked["part"].to_numpy()[a:b][query]
        query, ranked = query[kept], place[entry[kept]] - (shared[kept] << PLACES)
        by_rank = np.lexsort((ranked, query))
        query, ranked = query[by_rank], ranked[by_rank]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        best.append(ranked[top])
        sizes.append(np.bincount(query[top], minlength=b - a))
    offsets = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
    return pa.table({"query": asked["query"], "best": pa.ListArray.from_arrays(offsets, np.concatenate(best))})
