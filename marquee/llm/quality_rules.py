"""Quality rules whose cutoffs come with a guarantee on falsely rejected documents.

Every document gets counts over its whole text. Two fixed rules reject texts that are too short
or that mostly repeat themselves. Further rules compare a share (symbols, repeated lines,
repeated words, capitals, dividers) with a cutoff learned from labelled documents, separately for each
stratum (language):

* a cutoff is *certified* when an exact binomial test on the labelled good documents of the
  stratum shows that it rejects at most ``risk`` of good documents; the risk is divided by the
  number of rules, so that it holds for all rules together;
* the test level is divided by the number of rules and strata. Cutoffs of one rule are tested
  from loose to strict and the rejected sets are nested, so the order needs no further
  correction;
* among certified cutoffs the one that separates labelled bad from good documents best is used.
  A rule with no certified or no useful cutoff stays off in that stratum.

Everything runs as column expressions; per document only the counts leave the scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import bind, words
from marquee.session import cut_lineage

WINDOW = 5
#: Positions take the low bits of a packed window hash; a text can hold 2^28 words.
POSITION_BITS = 28
SHARES = ("symbol_share", "dup_line_share", "repeat_share", "capital_share", "divider_share")
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


@dataclass(frozen=True)
class RiskSettings:
    """``risk``: share of a stratum's good documents that all learned rules together may reject.
    ``level``: chance that any of these guarantees fails. ``good_weight``: how many times worse
    it is to reject a share of the good documents than to keep the same share of the bad."""

    risk: float = 0.02
    level: float = 0.05
    good_weight: float = 20.0


def _covered(starts: Column) -> Column:
    """Positions covered by windows that begin at the given sorted starts."""
    spans = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW).cast("long"),
                                                     F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)


def repeated_words(word_list: Column) -> Column:
    """Words inside five-word windows that occur twice or more, the first occurrence included.

    ``word_list`` must be a column or bound variable, since it is looked up many times.
    Sorting numbers packed from 35 hash bits and the position brings equal windows together. Most
    texts have no such neighbours and are done; the others compare the windows concerned by a
    64-bit hash of their words.
    """
    def packed(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1))
        return F.sort_array(F.transform(starts, lambda h, i: F.shiftleft(F.shiftrightunsigned(
            F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]), POSITION_BITS + 1), POSITION_BITS)
            .bitwiseOR(i)))

    def compared(near: Column) -> Column:
        windows = F.array_sort(F.transform(near, lambda at: F.struct(
            F.xxhash64(F.slice(word_list, at.cast("int") + 1, WINDOW)).alias("h"), at.alias("at"))))
        def equal(ws, w, i): return F.coalesce(w["h"] == F.get(ws, i)["h"], F.lit(False))
        return bind(windows, lambda ws: bind(F.sort_array(F.transform(
            F.filter(ws, lambda w, i: equal(ws, w, i + 1) | F.when(i > 0, equal(ws, w, i - 1)).otherwise(False)),
            lambda w: w["at"])), _covered))

    step = 1 << POSITION_BITS
    def among(ps: Column) -> Column:
        firsts = F.filter(ps, lambda p, i: F.get(ps, i + 1) - p < step)
        near = F.filter(ps, lambda p, i: (F.coalesce(F.get(ps, i + 1), p + 2 * step) - p < step)
                        | F.when(i > 0, p - F.get(ps, i - 1) < step).otherwise(False))
        return F.when(F.size(firsts) == 0, F.lit(0).cast("long")).otherwise(
            bind(F.transform(near, lambda p: p.bitwiseAND(F.lit(step - 1))), compared))

    return F.when(F.size(word_list) <= WINDOW, F.lit(0).cast("long")).otherwise(
        bind(F.transform(word_list, lambda w: F.xxhash64(w)), lambda hashes: bind(packed(hashes), among)))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            bind(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("n"), (
                F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("dup"))).alias("lines"),
            repeated_words(ws).alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
            F.size(F.filter(ws, lambda w: w == "|")).cast("long").alias("n_dividers"))

    return bind(words(text), of)


def flatten_measures(measures: Column) -> list[Column]:
    """The counts, the fixed verdict and the shares that the learned rules look at."""
    n = F.greatest(measures["n_words"], F.lit(1))
    return [
        measures["n_words"].alias("n_words"),
        measures["word_chars"].alias("word_chars"),
        measures["n_symbols"].alias("n_symbols"),
        measures["lines"]["dup"].alias("n_dup_lines"),
        measures["n_repeat_words"].alias("n_repeat_words"),
        ((measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])).alias("base_failed"),
        (measures["n_symbols"] / F.greatest(measures["word_chars"], F.lit(1))).alias("symbol_share"),
        (measures["lines"]["dup"] / F.greatest(measures["lines"]["n"], F.lit(1))).alias("dup_line_share"),
        (measures["n_repeat_words"] / n).alias("repeat_share"),
        (measures["n_capital_runs"] / n).alias("capital_share"),
        (measures["n_dividers"] / n).alias("divider_share"),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, stratum, counts, base_failed, shares) for every row of ``docs``."""
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
                       text_measures(F.col("text")).alias("m")).select(
        "doc_id", "stratum", *flatten_measures(F.col("m")))


def _log_gamma(x: Column) -> Column:
    """log of the gamma function by Stirling's series, after shifting the argument up by eight."""
    y = x + 8
    series = ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5))))
    shift = F.log(x)
    for k in range(1, 8):
        shift = shift + F.log(x + k)
    return series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed downward from k until terms no longer count.

    Terms more than about ten standard deviations below the mean add nothing to a double, so
    the sum has a bounded length whatever the number of labelled documents.
    """
    reach = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 60).cast("long")

    def term(j: Column) -> Column:
        i = (k - j).cast("double")
        return F.exp(_log_gamma(n + 1.0) - _log_gamma(i + 1.0) - _log_gamma(n - i + 1.0)
                     + i * math.log(p) + (n - i) * math.log1p(-p))

    return F.least(F.lit(1.0), F.aggregate(F.sequence(F.lit(0).cast("long"), reach), F.lit(0.0),
                                           lambda total, j: total + term(j)))


def learn_cutoffs(measures: DataFrame, labels: DataFrame, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """(stratum, rule, cutoff): a document whose share exceeds the cutoff is rejected.

    ``labels`` holds (doc_id, quality) with 1 for good; a document labelled twice counts as bad
    if any label says so. Documents that the fixed rules reject already take no part.
    """
    quality = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("good"))
    labelled = measures.where(~F.col("base_failed")).join(quality, "doc_id")
    # Per stratum, rule and interval between cutoffs: a table as small as their number.
    level = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: F.col("share") > c))
    cells = (labelled.select("stratum", "good", F.inline(F.array(*[
                F.struct(F.lit(s).alias("rule"), F.col(s).alias("share")) for s in SHARES])))
             .groupBy("stratum", "rule", level.alias("passed"))
             .agg(F.sum(F.when(F.col("good") == 1, 1).otherwise(0)).alias("good"),
                  F.sum(F.when(F.col("good") == 1, 0).otherwise(1)).alias("bad")))
    rejected = (cells.groupBy("stratum", "rule").agg(
                    F.sum("good").cast("double").alias("n_good"), F.sum("bad").cast("double").alias("n_bad"),
                    F.collect_list(F.struct("passed", "good", "bad")).alias("cells"))
                .select("*", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("at", "cutoff")))
    beyond = F.filter("cells", lambda c: c["passed"] > F.col("at"))
    def total(name): return F.aggregate(beyond, F.lit(0).cast("long"), lambda t, c: t + c[name])
    risk = settings.risk / len(SHARES)
    tested = rejected.select("stratum", "rule", "cutoff", "n_good", "n_bad",
                             total("good").alias("false"), total("bad").alias("caught"))
    strata = measures.select("stratum").distinct().agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("n_strata"))
    value = (F.col("caught") / F.greatest("n_bad", F.lit(1.0))
             - settings.good_weight * F.col("false") / F.greatest("n_good", F.lit(1.0)))
    certified = tested.join(F.broadcast(strata)).where(  # one row
        (F.col("n_good") > 0) & (F.col("false") <= F.col("n_good") * risk) & (value > 0)
        & (binomial_tail(F.col("false"), F.col("n_good"), risk) * len(SHARES) * F.col("n_strata") <= settings.level))
    return certified.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(value, F.col("cutoff"))).alias("cutoff"))


def rejection(cutoffs: DataFrame) -> Column:
    """A condition on ``stratum`` and the shares: true where a learned cutoff is exceeded.

    The cutoffs become literals: at most one per rule in each stratum that has the hundreds of
    labelled good documents a certificate needs.
    """
    condition = F.lit(False)
    by_stratum: dict[str, list] = {}
    for row in cutoffs.collect():
        by_stratum.setdefault(row["stratum"], []).append(row)
    for stratum, rows in sorted(by_stratum.items()):
        exceeded = F.lit(False)
        for row in sorted(rows, key=lambda r: r["rule"]):
            exceeded = exceeded | (F.col(row["rule"]) > row["cutoff"])
        condition = condition | ((F.col("stratum") == stratum) & exceeded)
    return condition


def judge_documents(docs: DataFrame, labels: DataFrame, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """Counts and verdict of every document: ``kept`` is false if a fixed or learned rule rejects it.

    Null and empty texts have no words and fail. Repeated rows are judged alike. Without labels
    only the fixed rules decide. Other columns of ``docs`` are ignored.
    """
    measures = cut_lineage(measure(docs))
    exceeded = rejection(learn_cutoffs(measures, labels, settings))
    return measures.withColumn("kept", ~F.col("base_failed") & ~exceeded)


def keep_good_documents(docs: DataFrame, labels: DataFrame, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    Texts are measured twice, once to learn the cutoffs and once to filter, which costs less
    than shuffling every text to meet its verdict.
    """
    exceeded = rejection(learn_cutoffs(cut_lineage(measure(docs)), labels, settings))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    judged = whole.select("row", F.coalesce("row.lang", F.lit("")).alias("stratum"),
                          text_measures(F.col("row.text")).alias("m")).select(
        "row", "stratum", *flatten_measures(F.col("m")))
    return judged.where(~F.col("base_failed") & ~exceeded).select("row.*")
