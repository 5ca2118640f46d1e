"""Exact top-k by inner product over a bit-sliced index.

Vectors are quantised to integers and stored in blocks by bit: one bitmap over the block's rows
for every bit of every component. For a query, the slices of all components, shifted by its
weights, are added with bitwise full adders, which gives the scores of all rows as bitmaps. The best rows
are picked from the highest bit downward; rows tied at the boundary are settled by id.
Queries meet the blocks in chunks, so memory depends on the sizes of block and chunk only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

#: Quantised components must stay below this size for scores to fit 64 bits.
MOST = 1 << 24


@dataclass(frozen=True)
class IndexSettings:
    """``spread`` copies of each block let that many tasks work on it at once."""

    scale: float = 64.0
    block_rows: int = 65_536
    chunk_rows: int = 128
    spread: int = 16


class SlicedBlock:
    """Bitmaps of a block's quantised components; rows are in the order of their ids."""

    def __init__(self, values: np.ndarray):
        self.rows, self.width = values.shape
        self.low = int(values.min())
        self.bits = max(1, int(values.max() - self.low).bit_length())
        words = -(-self.rows // 64)
        padded = np.zeros((self.width, words * 64), np.int64)
        padded[:, :self.rows] = (values - self.low).T
        planes = np.stack([np.packbits(padded >> b & 1, axis=1, bitorder="little").view(np.uint64)
                           for b in range(self.bits)], axis=1)
        #: The slices of component d start at row d * bits; their complements follow all slices.
        self.slices = np.concatenate([planes.reshape(-1, words), ~planes.reshape(-1, words)])
        self.valid = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Bitmaps of the bits of all scores, lowest first, and the number to add to each score.

        A negative weight adds the complement, whose value is 2^bits - 1 less the component's.
        """
        weight = np.abs(query)
        base = int(self.low * query.sum()) - int(((1 << self.bits) - 1) * weight[query < 0].sum())
        first = np.arange(self.width) * self.bits + (query < 0) * self.width * self.bits
        at: dict[int, list[np.ndarray]] = {}
        for a in range(int(weight.max(initial=0)).bit_length()):
            rows = first[(weight >> a & 1) == 1]
            for b in range(self.bits):
                at.setdefault(a + b, []).append(rows + b)
        total, carried, place = [], [], 0
        while place in at or carried or any(p > place for p in at):
            column = np.concatenate([self.slices[np.concatenate(at[place])] if place in at else self.slices[:0], *carried])
            carried = []
            while len(column) > 1:
                n = len(column) // 3
                if n:
                    x, y, z = column[:n], column[n:2 * n], column[2 * n:3 * n]
                    odd = x ^ y
                    carried.append((x & y) | (odd & z))
                    column = np.concatenate([odd ^ z, column[3 * n:]])
                else:
                    carried.append((column[0] & column[1])[None])
                    column = (column[0] ^ column[1])[None]
            total.append(column[0] if len(column) else np.zeros_like(self.valid))
            place += 1
        return np.array(total or [np.zeros_like(self.valid)]), base

    def best(self, query: np.ndarray, k: int, leave_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best rows other than those left out; ties go to earlier rows."""
        bits, base = self.scores(query)
        tied = self.valid.copy()
        for row in leave_out:
            tied[row // 64] &= ~np.uint64(1 << (row % 64))
        chosen = np.zeros_like(tied)
        for plane in bits[::-1]:
            ahead = chosen | (tied & plane)
            n = int(np.bitwise_count(ahead).sum())
            if n > k:
                tied &= plane
            else:
                chosen = ahead
                tied &= ~plane
        def positions(bitmap): return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        rows = positions(chosen)
        rows = np.concatenate([rows, positions(tied)[:k - len(rows)]])
        ones = bits[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        return rows, (ones.astype(np.int64) << np.arange(len(bits))[:, None]).sum(axis=0) + base


def quantise(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """(vec_id, values) with components ``floor(scale * x)``.

    Vectors that are null or hold null or non-finite components are left out, and so are rows without
    an id. A finite component that reaches 2^24 after scaling is an error.
    """
    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)) & ~F.isnan(x)

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        too_large = F.raise_error(F.lit(f"a vector has a component of {MOST / scale:g} or more, too large for 64-bit scores"))
        return F.when(F.abs(scaled) < MOST, F.floor(scaled).cast("int")).otherwise(too_large.cast("int"))

    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", usable)).select(
        "vec_id", F.transform("embedding", whole).alias("values"))


def _packed(rows: DataFrame, per_group: int, name: str) -> tuple[DataFrame, int]:
    """Rows gathered into groups of about ``per_group``, each one row of binary ids and values."""
    groups = max(1, -(-rows.count() // per_group))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        width = group["values"].map(len).max()
        values = np.zeros((len(group), width), np.int32)
        for i, row in enumerate(group["values"]):
            values[i, :len(row)] = row
        return pd.DataFrame({name: [key[0]], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "width": [width], "data": [values.tobytes()]})

    number = F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(groups)).cast("int")
    return rows.withColumn(name, number).groupBy(name).applyInPandas(
        pack, f"{name} int, ids binary, width int, data binary"), groups


def _unpacked(ids: bytes, width: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(data, np.int32).reshape(len(found), width).astype(np.int64)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, settings: IndexSettings = IndexSettings()) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other rows.

    Ties go to the smaller vec_id. Shorter vectors count as zero in components that they lack.
    Rows with the query's own id are left out; other columns are ignored.
    """
    values = cut_lineage(quantise(vectors, settings.scale))
    blocks, n_blocks = _packed(values, settings.block_rows, "block")
    chunks, _ = _packed(values.where(is_query), settings.chunk_rows, "chunk")
    # Every chunk meets every block, joined on the block's number and one of its copies.
    copies = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(settings.spread - 1))))
    asked = chunks.select(F.pmod("chunk", F.lit(settings.spread)).alias("part"), F.col("ids").alias("query_ids"),
                          F.col("width").alias("query_width"), F.col("data").alias("query_data"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, index, ids = None, None, None
        for row in (row for batch in batches for row in batch.itertuples()):
            if held != row.block:
                ids, data = _unpacked(row.ids, row.width, row.data)
                held, index = row.block, SlicedBlock(data) if data.size else None
            for query_id, query in zip(*_unpacked(row.query_ids, row.query_width, row.query_data)):
                if index is None:
                    rows = np.flatnonzero(ids != query_id)[:k]
                    scores = np.zeros(len(rows), np.int64)
                else:
                    fitted = np.zeros(index.width, np.int64)
                    fitted[:len(query)] = query[:index.width]
                    own = np.arange(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right"))
                    rows, scores = index.best(fitted, k, own)
                yield pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": scores})

    found = copies.join(asked, ["block", "part"]).mapInPandas(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
