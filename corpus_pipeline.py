"""From raw documents to training tokens, in five stages over whole tables.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the columns of the
``documents`` table; the last returns tokens. ``run`` chains them over the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import line_dedup, mixing, pieces, quality_rules, simhash
from marquee.llm.common import WORD_PATTERN, read_table, word_count
from marquee.llm.queries import tokenizer_model
from marquee.session import cut_lineage

#: What must be left of a document that lost lines: words, and the share of its characters.
LEAST_WORDS, LEAST_SHARE = 10, 0.25


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a fixed quality rule or a certified cutoff rejects."""
    return quality_rules.keep_good_documents(docs, read_table(spark, folder, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document or line already said, and documents of which only scraps are left.

    A document that lost lines goes if under ten words or under a quarter of its characters remain: it was a copy of others,
    whole or with small changes. Null texts and those without words go too; the rest of the columns stays as it is.
    """
    sized = docs.withColumn("n_chars", F.length("text").cast("long"))
    left = line_dedup.remove_repeated_lines(sized).where(F.col("text").rlike(WORD_PATTERN))
    length = F.length("text").cast("long")
    scraps = (length < F.col("n_chars")) & ((word_count(F.col("text")) < LEAST_WORDS) | (length < LEAST_SHARE * F.col("n_chars")))
    return left.where(~scraps).withColumn("n_chars", length)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group whose fingerprints link."""
    return simhash.keep_one_of_each(docs, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source gives its target share of words."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids with their byte spans, and the text that the ids decode to."""
    model = tokenizer_model()
    return pieces.decode_documents(pieces.encode_documents(docs, model), model)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order; the result of each is written to the shared checkpoint folder for the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
