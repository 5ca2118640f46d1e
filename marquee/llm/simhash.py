"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link when they differ in at most two of 64 bits. Candidates come from a grid:
a fingerprint is mapped to the number of one-bits in each of 16 four-bit segments. The Manhattan distance of two
such points never exceeds the number of differing bits, so fingerprints that link are at most two
steps apart and share a grid cell within one step of both. Every distinct fingerprint enters its
own cell and the cells one step away; cells with a single fingerprint are dropped.

Within the cells left, links are verified exactly: fingerprints differ in at most two bits just
if flipping at most one bit of each gives the same value. Such a value has at most 65
fingerprints around it, so crowded cells, which large groups of near copies cause, cost no more
per fingerprint than others, and no cell is ever turned into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import component_roots
from marquee.session import cut_lineage

SEED = 42
SEGMENT_BITS = 4
#: Shingles whose bits are counted at a time.
COUNTED = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles.

    ASCII letters count as lower case and only ASCII white space separates words, which is what
    ``bytes`` methods do. A shorter text is one shingle; a text without words gives 0.
    """
    ws = (text or "").encode().lower().split()
    if not ws:
        return 0
    size = min(shingle_words, len(ws))
    shingles = map(b" ".join, zip(*[ws[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(ws) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at:at + COUNTED].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, bits) with the fingerprint as a signed number; null texts have none of the bits.

    ``text_key`` is a hash of the text, which tells apart different texts with one id.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(2)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_key", "bits"])

    return docs.mapInArrow(compute, f"doc_id {kind}, text_key long, bits long")


def segment_counts(bits: Column) -> Column:
    """One-bits in each four-bit segment, as the sixteen hexadecimal digits of a number."""
    def half(x: Column) -> Column:
        pairs = x.bitwiseAND(F.lit(0x55555555)) + F.shiftright(x, 1).bitwiseAND(F.lit(0x55555555))
        return pairs.bitwiseAND(F.lit(0x33333333)) + F.shiftright(pairs, 2).bitwiseAND(F.lit(0x33333333))
    low = half(bits.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.shiftleft(half(F.shiftrightunsigned(bits, 32)), 32).bitwiseOR(low)


def _cells(point: Column) -> Column:
    """The grid cell of a point and those one step away in one segment."""
    steps = []
    for shift in range(0, 64, SEGMENT_BITS):
        count = F.shiftright(point, shift).bitwiseAND(F.lit(15).cast("long"))
        steps += [F.when(count < SEGMENT_BITS, point + F.lit(1 << shift)), F.when(count > 0, point - F.lit(1 << shift))]
    return F.array_compact(F.array(point, *steps))


def _centres(bits: Column, cell: Column) -> Column:
    """The values within one bit of a fingerprint that lie in the given cell."""
    powers = [F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)]
    return F.filter(F.array(bits, *[bits.bitwiseXOR(p) for p in powers]), lambda value: segment_counts(value) == cell)


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b): links between the ``node`` values of distinct fingerprints (bits, node).

    Every two fingerprints within two bits are joined by a path of such links; around one centre
    all are linked to the least node only.
    """
    near = prints.select("bits", "node", F.explode(_cells(segment_counts(F.col("bits")))).alias("cell"))
    shared = near.groupBy("cell").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high")
    around = near.join(shared.select("cell"), "cell").select("node", F.explode(_centres(F.col("bits"), F.col("cell"))).alias("centre"))
    hub = around.withColumn("hub", F.min("node").over(Window.partitionBy("centre")))
    return hub.where(F.col("node") != F.col("hub")).select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, bits, first) for every row; ``first`` is the least (doc_id, text_key) of the row's group.

    Groups are found among fingerprints, so rows without an id carry links as well as others.
    """
    found = cut_lineage(fingerprints(docs, shingle_words))
    filled = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    prints = cut_lineage(found.groupBy("bits").agg(F.min(filled).alias("least")))
    roots = component_roots(linked_fingerprints(prints.select("bits", F.col("bits").alias("node"))))
    rooted = prints.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return found.join(rooted.join(firsts, "root").select("bits", "first"), "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most two differing bits, null if
    no row of the group has an id. Texts without words have fingerprint zero and link like others. Other columns are ignored.
    """
    return _grouped(docs, shingle_words).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id.

    If that id stands for several texts of the group, one of them stays; texts of other groups under the same
    id are judged on their own. Of rows equal in id and text one stays. Rows without an id can't be told apart and all stay.
    """
    groups = cut_lineage(_grouped(docs, shingle_words).where("doc_id is not null").groupBy("doc_id", "text_key").agg(
        F.count(F.lit(1)).alias("n"), F.first("first").alias("first")).select(
        F.struct("doc_id", "text_key").alias("key"), "n", (F.col("first") < F.struct("doc_id", "text_key")).alias("gone")))
    gone, repeated = groups.where("gone").select("key"), groups.where("not gone and n > 1").select("key")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_key")) == F.col("key")
    if repeated.isEmpty():
        return whole.join(gone, same, "left_anti").select("row.*")
    once = (whole.join(repeated, same, "left_semi").groupBy("row.doc_id", F.xxhash64("row.text"))
            .agg(F.first("row").alias("row")).select("row"))
    return whole.join(gone.union(repeated), same, "left_anti").union(once).select("row.*")
