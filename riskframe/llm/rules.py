"""Quality rules for texts whose cut-offs are certified on labelled documents, in DataFrame functions throughout."""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.store import stored, table

SPACES = " \t\n\x0b\f\r"
#: Measures of a text (larger is worse) and the cut-offs tried for each, from lenient to strict.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbol_share": (0.5, 0.2, 0.1, 0.05, 0.02),
    "repeat_share": (0.4, 0.3, 0.2, 0.1),
    "duplicate_line_share": (0.5, 0.3, 0.2, 0.1, 0.05),
    "mean_word_chars": (20.0, 15.0, 12.0, 10.0),
}


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *keep: str) -> DataFrame:
    """Counts over whole texts: words, their characters, symbols, repeated lines and words in repeated windows.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    words inside three-word windows that occur twice or more, the first
    occurrence included.  A null text counts as empty.

    Each count is an expression over one row, so no text is ever shuffled.  For
    repeated windows, a window's hash and its position share one number; once
    sorted, equal windows are neighbours, and the words themselves confirm them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select(
        F.col(id_col), *keep, words.alias("__words"), lines.alias("__lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
    )
    size = F.size("__words")
    # Positions take the low bits, as many as the longest possible text needs; the rest is hash.
    bits = F.length(F.bin(size.cast("bigint")))
    word = lambda i: F.get("__words", i)
    same = lambda i, j: (word(i) == word(j)) & (word(i + 1) == word(j + 1)) & (word(i + 2) == word(j + 2))
    keyed = F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.call_function("shiftleft", F.xxhash64(word(i), word(i + 1), word(i + 2)), F.col("__bits")).bitwiseOR(i.cast("bigint")),
    )
    measured = split.withColumn("__bits", bits)
    measured = measured.withColumn("__keys", F.when(size >= 3, F.sort_array(keyed)).otherwise(F.array().cast("array<bigint>")))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("__bits")) - 1
    place = lambda key: key.bitwiseAND(F.col("__mask")).cast("int")
    twin = lambda key, other: (F.call_function("shiftright", key.bitwiseXOR(other), F.col("__bits")) == 0) & same(place(key), place(other))
    next_key = lambda i: F.get("__keys", i + 1)
    measured = measured.withColumn("__mask", mask)
    pairs = F.filter(F.transform("__keys", lambda key, i: F.when(twin(key, next_key(i)), F.array(place(key), place(next_key(i))))), lambda pair: pair.isNotNull())
    measured = measured.withColumn("__again", F.sort_array(F.array_distinct(F.flatten(pairs))))
    covered = F.aggregate(
        F.transform("__again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("__again", i + 1) - at, F.lit(3))).cast("bigint")),
        F.lit(0).cast("bigint"), lambda total, n: total + n,
    )
    return measured.select(
        F.col(id_col), *keep,
        size.cast("bigint").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("__lines").cast("bigint").alias("n_lines"),
    )


def _measures() -> dict[str, Column]:
    return {
        "symbol_share": F.col("n_symbols") / F.greatest(F.lit(1), F.col("word_chars")),
        "repeat_share": F.col("n_repeat_words") / F.greatest(F.lit(1), F.col("n_words")),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.lit(1), F.col("n_lines")),
        "mean_word_chars": F.col("word_chars") / F.greatest(F.lit(1), F.col("n_words")),
    }


def binomial_tail(rejected: int, total: int, rate: float) -> float:
    """Chance of at most ``rejected`` hits among ``total`` draws that hit at ``rate``."""
    if rejected >= total:
        return 1.0
    chance = lambda k: exp(lgamma(total + 1) - lgamma(k + 1) - lgamma(total - k + 1) + k * log(rate) + (total - k) * log1p(-rate))
    if rejected >= total * rate:
        return 1.0 - sum(_falling(chance, rejected + 1, total + 1, 1))
    return sum(_falling(chance, rejected, -1, -1))


def _falling(chance, start: int, stop: int, step: int):
    """Terms from the largest on, until they no longer matter."""
    for k in range(start, stop, step):
        term = chance(k)
        yield term
        if term < 1e-18:
            return


def certified_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Strictest cut-off of each measure in each stratum that is sure to spare good documents.

    ``counts`` has an id, ``stratum`` and the columns of ``text_counts``;
    ``labels`` the same id and ``quality``, 1 for good.  With probability
    ``1 - doubt`` over the labelled sample, no stratum loses more than ``risk``
    of its good documents to all measures together.  The exact binomial bound
    of each cut-off takes an equal share of ``doubt`` (Bonferroni), and each
    measure an equal share of ``risk``.  Where too few labels exist to be sure,
    the cut-off is null and rejects nothing.

    One row of counts per stratum reaches the driver, so a stratum should be a
    coarse class such as the language.
    """
    id_col = labels.columns[0]
    good = labels.where("quality = 1").select(F.col(id_col)).distinct()
    measures = _measures()
    over = [F.count_if(measures[m] > cut).alias(f"{m}_{i}") for m, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)]
    rows = counts.join(good, id_col, "left_semi").groupBy(stratum).agg(F.count("*").alias("total"), *over).collect()
    tests = max(1, len(rows)) * len(over)
    found = []
    for r in rows:
        sure = [
            [cut for i, cut in enumerate(cuts) if binomial_tail(r[f"{m}_{i}"], r["total"], risk / len(CUTOFFS)) <= doubt / tests]
            for m, cuts in CUTOFFS.items()
        ]
        found.append((r[stratum], *(min(cuts, default=None) for cuts in sure)))
    kind = counts.schema[stratum].dataType.simpleString()
    return counts.sparkSession.createDataFrame(found, f"__stratum {kind}, " + ", ".join(f"max_{m} double" for m in CUTOFFS))


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Judge every document by fixed base rules and by cut-offs certified on labelled ones.

    Returns a row per row of ``docs`` with ``doc_id``, the counts of
    ``text_counts``, ``base_failed`` (under 50 words, or over half of them in
    repeated windows) and ``kept``.  Documents of a stratum without labels, a
    null one included, face the base rules only.  ``labels`` with null or
    missing values teach nothing.
    """
    counts = stored(text_counts(docs, "doc_id", "text", stratum), "counts")
    cutoffs = certified_cutoffs(counts, labels.select("doc_id", "quality"), stratum, risk, doubt)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passes = F.lit(True)
    for name, value in _measures().items():
        passes = passes & F.coalesce(value <= F.col(f"max_{name}"), F.lit(True))
    judged = counts.join(F.broadcast(cutoffs), F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes).alias("kept"),
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on all documents, with cut-offs per language."""
    return quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
