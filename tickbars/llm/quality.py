"""Quality rules whose thresholds follow the data.

Fixed rules reject texts that are too short or repeat themselves. All other limits come from the corpus: for every
language and source, mergeable quantile sketches describe how its texts look, and a text that lies far outside the
middle half of its own group is rejected. The quantiles of a group are blended with those of its language, and these with
those of the whole corpus: the more texts a group has, the more it counts itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words of the windows in which repetition is counted.
WINDOW = 5
#: What is compared with its group: name to expression, and the least spread that a group is taken to have, so that
#: groups of nearly equal texts don't reject harmless ones.
MEASURES = {
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.02),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.15),
    "mean_word_length": ("try_divide(word_chars, n_words)", 1.0),
}
#: How many spreads a text may lie outside the middle half of its group.
FENCE = 3.0
#: With so many texts, a group counts as much as the larger one that it is blended with.
EQUAL_TEXTS = 200


def text_counts(docs: DataFrame) -> DataFrame:
    """Add counts over the whole text to each document; a null text has none of anything.

    n_words, word_chars (code points in words), n_symbols, n_lines (with a word), n_dup_lines (equal to an earlier
    one) and n_repeat_words (words in windows of five words that occur twice or more, the first occurrence included).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("_words", F.array_remove(F.split(text, SPACE, -1), "")).withColumn("_lines", lines)
    last = F.size("_words") - WINDOW
    windows = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    )
    split = split.withColumn("_windows", F.when(last >= 0, windows))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(repeats, _repeated_words("_windows")).otherwise(0),
    }
    counted = split.select(*docs.columns, *(count.cast("long").alias(name) for name, count in counts.items()))
    return counted


def _repeated_words(windows: str) -> Column:
    """How many words the windows cover whose hash occurs more than once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(ordered: Column) -> Column:
        same = lambda w, i: (F.get(ordered, i - 1)["hash"] == w["hash"]) | (F.get(ordered, i + 1)["hash"] == w["hash"])
        return F.transform(F.filter(ordered, lambda w, i: F.coalesce(same(w, i), F.lit(False))), lambda w: w["at"])

    starts = F.array_sort(F.transform(F.array(placed), repeated)[0])
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["words"] + at + WINDOW - F.greatest(done["end"], at)).alias("words"), (at + WINDOW).alias("end")
        ),
    )
    return covered["words"]


def group_limits(counted: DataFrame) -> DataFrame:
    """Return lang, source and, for each measure, the array of its least and greatest allowed value."""
    measured = counted.select("lang", "source", *(F.expr(value).alias(name) for name, (value, _) in MEASURES.items()))
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES)
    )
    merged = [F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)]
    by_lang = sketches.groupBy(F.col("lang").alias("of")).agg(F.struct(*merged).alias("language"))
    overall = sketches.agg(F.struct(*merged).alias("corpus"))
    groups = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(overall))

    def limits(name: str, least_spread: float) -> Column:
        def blended(share: float) -> Column:
            quantile = None
            for level in ("corpus.", "language.", ""):
                own = F.kll_sketch_get_quantile_double(F.col(level + name), F.lit(share))
                weight = F.col(level + "texts") / (F.col(level + "texts") + EQUAL_TEXTS)
                quantile = own if quantile is None else F.coalesce(weight * own + (1 - weight) * quantile, quantile)
            return quantile

        low, high = blended(0.25), blended(0.75)
        reach = FENCE * F.greatest(high - low, F.lit(least_spread))
        return F.array(low - reach, high + reach).alias(name)

    return groups.select("lang", "source", *(limits(name, spread) for name, (_, spread) in MEASURES.items()))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id, the counts of text_counts, base_failed and kept of every document.

    base_failed: fewer than 10 words, or more than a fifth of them in repeated windows. Only texts that pass shape the
    thresholds. Null languages and sources are groups of their own; a measure that a text doesn't have can't fail it.
    """
    counted = text_counts(docs.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).checkpoint()
    limits = group_limits(counted.where("not base_failed")).select(
        F.struct("lang", "source").alias("of"), *(F.col(name).alias(f"{name}_limits") for name in MEASURES)
    )
    judged = counted.join(limits, F.struct("lang", "source").eqNullSafe(F.col("of")), "left")
    kept = ~F.col("base_failed")
    for name, (value, _) in MEASURES.items():
        allowed = F.col(f"{name}_limits")
        kept &= F.coalesce(F.expr(value).between(allowed[0], allowed[1]), F.lit(True))
    return judged.select(*counted.drop("lang", "source").columns, kept.alias("kept"))


def keep_good(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents without the rejected ones."""
    rejected = judged.where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
