"""Shards hold nearly equal bytes, also when one text makes up a third of all rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from made_up import documents, odd_documents, sentence

from marquee.llm import sharding as S


def by_shard(found) -> dict[int, list]:
    shards = defaultdict(list)
    for row in found:
        shards[row.shard].append(row)
    return shards


def test_bytes_are_balanced_and_slots_have_no_gaps(spark):
    rng = random.Random(11)
    rows = [(i, "the same text in many rows" if i % 3 == 0 else sentence(rng, rng.randint(1, 60)), "en", "web") for i in range(9000)]
    docs = documents(spark, rows)
    found = S.assign_shards(docs, S.ShardSettings(shards=10)).collect()
    shards = by_shard(found)
    assert sorted(r.doc_id for r in found) == list(range(9000)) and sorted(shards) == list(range(10))
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 10
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    texts = {row[0]: row[1].encode() for row in rows}
    assert all(r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)
    assert {(r.doc_id, r.shard, r.slot) for r in found} == {
        (r.doc_id, r.shard, r.slot) for r in S.assign_shards(docs.repartition(5), S.ShardSettings(shards=10)).collect()}


def test_written_shards_hold_the_rows(spark, scratch_dir):
    docs = documents(spark, [(i, f"text {i}", "en", "web") for i in range(100)])
    S.write_shards(docs, f"{scratch_dir}/shards", S.ShardSettings(shards=4), file_bytes=300)
    written = spark.read.parquet(f"{scratch_dir}/shards")
    placed = {r.doc_id: r.shard for r in S.assign_shards(docs, S.ShardSettings(shards=4)).collect()}
    assert {r.doc_id: r.shard for r in written.collect()} == placed


def test_equal_texts_stay_together_up_to_the_largest_row(spark):
    rng = random.Random(12)
    pairs = [sentence(rng, 150) for _ in range(300)]
    rows = [(i, text, "en", "web") for i, text in enumerate([*pairs, *pairs, sentence(rng, 400)])]
    places = defaultdict(set)
    for row in S.assign_shards(documents(spark, rows), S.ShardSettings(shards=30)).collect():
        places[rows[row.doc_id][1]].add(row.shard)
    assert all(len(shards) == 1 for shards in places.values())


def test_written_shards_keep_a_column_named_shard(spark, scratch_dir):
    docs = odd_documents(spark)
    S.write_shards(docs, f"{scratch_dir}/shards", S.ShardSettings(shards=3))
    written = spark.read.parquet(f"{scratch_dir}/shards")
    assert written.count() == docs.count() and {r.shard for r in written.select("shard").collect()} == {"extra"}
    assert set(written.columns) == {*docs.columns, "shard_"}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = S.assign_shards(docs).collect()
    assert len(found) == docs.count()
    assert {r["size"] for r in found if r.doc_id in (1, 2)} == {16}
    assert S.assign_shards(docs.limit(0)).count() == 0
