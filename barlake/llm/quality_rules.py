"""Quality rules whose cutoffs carry a proven limit on false rejections.

Every document gets plain text statistics.  The rules tighten over a fixed series of levels.  On
labelled documents, level after level is tested: an exact binomial bound must show that at most
``RISK`` of the good documents of a stratum are rejected.  Testing in a fixed order and stopping at
the first failure needs no correction within a stratum; across strata the error is divided by
their number (Bonferroni).  Everything is DataFrame work without Python code on executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import new_work_dir

#: Largest share of good documents of a stratum that the rules may reject.
RISK = 0.05
#: Probability that this limit is broken in any stratum.
ERROR = 0.05
#: Fewest words of a document, and the largest share of its words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Cutoffs of each statistic from the loosest level to the strictest.
LEVELS = {
    "symbols_per_word": [2.0, 1.5, 1.0, 0.8, 0.6, 0.45, 0.3, 0.2],
    "capital_share": [0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3],
    "exclamations_per_word": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_line_share": [0.9, 0.8, 0.7, 0.6, 0.55, 0.5, 0.45, 0.4],
}

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more."""

    def covered(found: Column) -> Column:
        def twice(entry: Column, i: Column) -> Column:
            before = (i > 0) & (F.get(found, i - 1)["hash"] == entry["hash"])
            return before | F.coalesce(F.get(found, i + 1)["hash"] == entry["hash"], F.lit(False))

        places = F.sort_array(F.transform(F.filter(found, twice), lambda e: e["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        return F.aggregate(
            places,
            start,
            lambda a, at: F.struct((a["words"] + F.least(F.lit(3), at - a["last"])).alias("words"), at.alias("last")),
            lambda a: a["words"],
        )

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(placed), covered))

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return F.when(F.size(words) < 4, 0).otherwise(_let(_let(words, windows), counted))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the statistics of ``LEVELS``."""
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(_SPACE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    counts = _let(
        words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))
    )
    line_counts = _let(
        lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))
    )
    measured = docs.withColumns({
        "_words": counts,
        "_lines": line_counts,
        "word_chars": F.length(F.translate(text, _SPACE, "")).cast("long"),
        "n_symbols": _count(text, _SYMBOLS),
        "_capitals": _count(text, _CAPITALS),
        "_exclamations": _count(text, "!"),
    })
    per_word = F.greatest(F.col("_words.n_words"), F.lit(1))
    return measured.withColumns({
        "n_words": F.col("_words.n_words"),
        "n_dup_lines": F.col("_lines.again"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
        "symbols_per_word": F.col("n_symbols") / per_word,
        "capital_share": F.col("_capitals") / F.greatest("word_chars", F.lit(1)),
        "exclamations_per_word": F.col("_exclamations") / per_word,
        "repeated_line_share": F.col("_lines.again") / F.greatest("_lines.lines", F.lit(1)),
    }).drop("_words", "_lines", "_capitals", "_exclamations")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rejecting_level() -> Column:
    """The first level whose cutoffs reject the document; the number of levels if none does."""
    count = len(next(iter(LEVELS.values())))
    first = [
        F.coalesce(*(F.when(F.col(name) > cutoff, F.lit(level)) for level, cutoff in enumerate(cutoffs)), F.lit(count))
        for name, cutoffs in LEVELS.items()
    ]
    return F.least(*first)


def binomial_tail(trials: Column, hits: Column, share: float) -> Column:
    """Probability of at most ``hits`` in ``trials`` draws of probability ``share``, summed in logarithms."""
    odds = F.log(F.lit(share / (1 - share)))
    first = trials * F.log(F.lit(1 - share))
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((trials - i + 1) / i) + odds
        top = F.greatest(term, a["sum"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(a["sum"] - top))).alias("sum"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<long>"))
    return F.exp(F.aggregate(steps, start, add, lambda a: a["sum"]))


def proven_levels(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The level each stratum may use: (stratum, level).

    ``labelled`` has stratum, good (boolean) and level, the first level that rejects the document.
    Of the levels proven safe, the one that rejects most bad documents is taken, and of equals the
    loosest.  A stratum with too few good labels to prove anything gets no row.
    """
    counts = labelled.groupBy("stratum", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    levels = len(next(iter(LEVELS.values())))
    # one small row per stratum with its counts by level
    by = counts.groupBy("stratum").agg(
        F.sum("good").alias("trials"), F.collect_list(F.struct("level", "good", "bad")).alias("found")
    )
    by = by.withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(0))))

    def rejected(level: Column, what: str) -> Column:
        return F.aggregate(
            "found", F.lit(0).cast("long"), lambda a, f: a + F.when(f["level"] <= level, f[what]).otherwise(F.lit(0))
        )

    tested = (
        by.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
        .withColumns({"false": rejected(F.col("level"), "good"), "caught": rejected(F.col("level"), "bad")})
        .withColumn(
            "safe",
            (F.col("false") < risk * F.col("trials"))
            & (binomial_tail(F.col("trials"), F.col("false"), risk) <= error / F.col("strata")),
        )
    )
    stopped = tested.groupBy("stratum").agg(
        F.min(F.when(~F.col("safe"), F.col("level"))).alias("stop"),
        F.collect_list(F.struct("caught", (-F.col("level")).alias("loose"))).alias("options"),
    )
    usable = F.filter("options", lambda o: F.col("stop").isNull() | (-o["loose"] < F.col("stop")))
    return stopped.select("stratum", (-F.array_max(usable)["loose"]).alias("level")).where("level is not null")


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of ``docs`` but for text, with the text statistics, base_failed and kept.

    A document fails the base rules with under 50 words or over half of them in repeated three-word
    windows.  Others are kept unless the proven level of their stratum, the language, rejects them.
    ``labels`` marks documents with quality 1 (good) or 0 by ``doc_id``; of repeated labels the lowest
    counts, null ones are ignored.  Null languages form a stratum of their own.  Null and empty
    texts have no words and fail.  The result columns replace columns of the same names.  Texts are measured
    once; what was measured is written under ``spark.checkpoint.dir``.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *LEVELS]
    docs = docs.drop(*names, "_stratum", "_level")
    stratum = F.coalesce("lang", F.lit(""))
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    folder = f"{new_work_dir(docs.sparkSession, 'quality_rules')}/measured"
    text_statistics(docs).drop("text").withColumn("base_failed", base_failed()).write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)
    labelled = measured.join(marked, "doc_id").where("not base_failed")
    levels = proven_levels(
        labelled.select(stratum.alias("stratum"), (F.col("_quality") == 1).alias("good"), rejecting_level().alias("level"))
    )
    allowed = levels.select(F.col("stratum").alias("_stratum"), F.col("level").alias("_level"))
    judged = measured.join(allowed, stratum == F.col("_stratum"), "left")
    passes = F.col("_level").isNull() | (rejecting_level() > F.col("_level"))
    return judged.withColumn("kept", ~F.col("base_failed") & passes).drop("_stratum", "_level")
