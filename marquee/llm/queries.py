"""Each text operator applied, with production settings, to the tables of a data folder."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (bit_sliced, filter_audit, line_dedup, manifest, mixing, pieces, private_data, quality_rules,
                         sharding, simhash, token_counts, toxicity, url_filter)
from marquee.llm.common import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the keep-or-reject verdict of every document."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes over all documents."""
    return sharding.assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    sizes = mixing.document_sizes(read_table(spark, folder, "documents"))
    return mixing.choose_copies(sizes).select("doc_id", "size", "source_size", "target",
                                              (F.col("copies") * F.col("size")).alias("taken"))


def tokenizer_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document encoded into pieces and decoded again."""
    model = tokenizer_model()
    encoded = pieces.encode_documents(read_table(spark, folder, "documents"), model)
    return pieces.digests(pieces.decode_documents(encoded.select("doc_id", "ids"), model))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it links to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and all spans found."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(list(private_data.BASE_KINDS)))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in private_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(private_data.listed(base).cast("binary"), 256).alias("base_sha256"),
                        private_data.listed(F.col("spans")).alias("spans"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, bad) for the pages whose document has a quality label.

    The last part of a page's path is the id of the document that it holds, as in ``/en/7817.html``.
    """
    _, path = url_filter.host_and_path(F.col("url"))
    held = pages.select("page_id", F.regexp_extract(path, r"/([0-9]+)(?:\.html|/)?$", 1).try_cast("long").alias("doc_id"))
    return held.join(labels.where("quality is not null"), "doc_id").select("page_id", (F.col("quality") == 0).alias("bad"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by listed rules, else by its path template.

    The quality of the documents that pages hold labels the pages.
    """
    pages = read_table(spark, folder, "pages")
    labels = page_labels(pages, read_table(spark, folder, "labels"))
    return url_filter.judge_urls(pages, labels, block=["net/", "example.com/de/"],
                                 allow=["example.net/en/", "org/fr/"])


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return bit_sliced.top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the numbers of its lines that an earlier line already said."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    gone = line_dedup.repeated_lines(docs)
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    gone = gone.select(F.struct("doc_id", "text_key").alias("gone"), "lines")
    return docs.select("doc_id", "text_key").join(gone, F.struct("doc_id", "text_key").eqNullSafe(F.col("gone")), "left").select(
        "doc_id", F.size(lines).alias("n_removed"), lines.alias("removed_lines"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = toxicity.train(*toxicity.sample_labelled(docs, labels))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and whether it exceeds a context of 512 tokens."""
    spec = tokenizer_model(name="byte_bpe_50k.json").decode()
    return token_counts.count_tokens(read_table(spark, folder, "documents"), spec).withColumn("over_limit", F.col("n_tokens") > 512)


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the Merkle manifest of the corpus, and whether its proof still holds.

    A third of the documents, chosen by id, is shown to the proof with its text in lower case, as a
    careless clean-up would leave it; those whose text had capitals must fail.
    """
    docs = read_table(spark, folder, "documents")

    def digest(text: Column) -> Column:
        return manifest.row_digest(*map(F.col, ["doc_id", "source", "lang", "n_chars"]), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), digest(F.col("text")).alias("digest"),
                       F.when(changed, digest(lowered)).alias("changed"))
    proved = manifest.prove(manifest.build_manifest(rows))
    shown = F.coalesce("item.changed", "item.digest")
    return proved.select(
        F.col("item.id").alias("doc_id"), F.col("item.digest").alias("leaf"), "subroot", "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"), manifest.fold(shown, F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source in every order, with the good and toxic documents lost.

    The filters are A few words, B repetition, C capitals, D symbols and E copies.
    """
    failed = filter_audit.failed_filters(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                                                       F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed.join(labels, "doc_id", "left").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), "good", "toxic",
        *[F.col(name).alias(letter) for letter, name in zip("ABCDE", ["few_words", "repetitive", "capitals", "symbols", "copied"])])
    return filter_audit.audit_filters(rows, list("ABCDE"), ["good", "toxic"])
