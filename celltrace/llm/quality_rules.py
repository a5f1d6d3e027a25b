"""Quality rules whose limits follow the data.

Each text is measured with column expressions: which share of it is symbols,
capitals, repeated words and repeated lines. A share of a short text says little, so
each comes with the range that chance leaves it. Quantile sketches of the upper ends
are kept per language and source and merged upwards, so that a source with few
texts uses its language's limits, and a rare language those of all texts. A text is
dropped if even the lower end of a share is far above what its group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.session import SavedTables

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Shares that are high in bad texts: the part and the whole of each.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def _share(measure: str, deviations: float) -> Column:
    """Wilson bound of a share: the value that lies so many standard deviations of chance above (or below) it."""
    part, whole = (F.col(c).cast("double") for c in MEASURES[measure])
    z = deviations * deviations
    chance = F.sqrt(part * (whole - part) / F.greatest(whole, F.lit(1.0)) + z / 4)
    return (part + z / 2 + deviations * chance) / (whole + z)


def _without(text: Column, letters: str) -> Column:
    return F.char_length(F.translate(text, letters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has twice or more."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.slice(words, 1, F.size(words) - 2),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))
    return F.sort_array(windows)


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with its text replaced by counts; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = docs.withColumns({
        "_words": F.array_remove(F.split(spaced, " +"), ""), "_lines": lines,
        "word_chars": _without(text, SPACES).cast("long"),
        "n_symbols": (F.char_length(text) - _without(text, SYMBOLS)).cast("long"),
        "n_capitals": (F.char_length(text) - _without(text, CAPITALS)).cast("long"),
    }).drop(text_col)
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": _repeated_words(F.col("_words")),
    }).drop("_words", "_lines")
    repeated = F.filter("_windows", lambda x, i: x["hash"].eqNullSafe(F.get("_windows", i - 1)["hash"])
                        | x["hash"].eqNullSafe(F.get("_windows", i + 1)["hash"]))
    counted = counted.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["at"]))).drop("_windows")
    covered = F.aggregate("_at", F.struct(F.lit(0).alias("sum"), F.lit(-3).alias("last")), lambda state, at: F.struct(
        (state["sum"] + F.least(F.lit(3), at - state["last"])).alias("sum"), at.alias("last")))["sum"]
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


def _limits(measured: DataFrame, least_texts: int, quantile: float, times: float, deviations: float) -> DataFrame:
    """The highest accepted value of each measure per language and source."""
    sketched = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(_share(m, deviations)).alias(m) for m in MEASURES))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_language = sketched.groupBy("lang").agg(*merged)
    overall = by_language.agg(*merged)

    def named(level: DataFrame, prefix: str) -> DataFrame:
        return level.withColumnsRenamed({c: f"{prefix}_{c}" for c in level.columns})

    levels = (sketched.join(named(by_language, "l"), F.col("lang").eqNullSafe(F.col("l_lang")))
              .join(F.broadcast(named(overall, "o"))))  # one row

    def limit(measure: str) -> Column:
        sketch = (F.when(F.col("n") >= least_texts, F.col(measure)).when(F.col("l_n") >= least_texts, F.col(f"l_{measure}"))
                  .otherwise(F.col(f"o_{measure}")))
        usual = F.kll_sketch_get_quantile_double(sketch, F.lit(quantile))
        return times * usual / (1 - usual + times * usual)  # `times` the odds, so a limit stays below 1

    return levels.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                         *(limit(m).alias(f"max_{m}") for m in MEASURES))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        source_col: str = "source", least_words: int = 50, most_repeated_percent: int = 50,
                        least_texts: int = 100, quantile: float = 0.75, times: float = 4.0,
                        deviations: float = 2.0) -> DataFrame:
    """Per row of `docs`: id, lang, source, the counts, the measures with their limits, base_failed and kept.

    Texts with fewer than `least_words` words, or with more than `most_repeated_percent` percent of them in repeated
    three-word windows, fail outright and do not shape the limits. The limit of a measure is `times` the odds of the
    `quantile` of its group, which holds as long as fewer than a quarter of the group are bad. Shares are taken
    `deviations` standard deviations of chance higher for the limits, and lower for the verdict. A group of fewer than
    `least_texts` texts uses the limits of its language, then of all texts. Null languages and sources are groups
    of their own; null texts count as empty and fail; repeated rows are judged each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       F.col(text_col).cast("string").alias("text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    measured = measure_texts(rows).withColumn("base_failed", failed)
    measured = SavedTables(docs.sparkSession).save(measured, "measured")
    limits = _limits(measured.filter("not base_failed"), least_texts, quantile, times, deviations)
    within = F.lit(True)
    for m in MEASURES:
        within &= _share(m, -deviations) <= F.col(f"max_{m}")
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return (judged.drop("_lang", "_source").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
            .withColumnsRenamed({"id": id_col, "lang": lang_col, "source": source_col}))
