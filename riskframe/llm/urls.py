"""URL filtering by host and path rules and a character language-model ratio, in DataFrame functions throughout."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.store import stored, table

#: Characters of a gram: the last is predicted from those before it.
GRAM = 5
PAD = "\x02"
#: How much weight a shorter context keeps against what the longer one has seen.
SMOOTHING = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null where none does.

    ``rules`` are (``allow`` or ``block``, host and path).  A rule fits its host
    and all subdomains where the path begins with the rule's.  Each rule is a
    branch of one expression, which suits lists of up to some hundred rules.
    """
    found = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if found is None else found


def grams(url: Column) -> Column:
    """Every character of a url with the ones before it, padded at the start."""
    chars = F.split(F.concat(F.lit(PAD * (GRAM - 1)), url), "")
    ends = F.when(F.length(url) > 0, F.sequence(F.lit(1), F.length(url))).otherwise(F.array().cast("array<int>"))
    return F.transform(ends, lambda i: F.array_join(F.slice(chars, i, F.lit(GRAM)), ""))


def gram_weights(seen: DataFrame) -> DataFrame:
    """Log-likelihood ratio of the last character of each gram: accepted over rejected model.

    ``seen`` has ``gram`` and its counts ``good`` and ``bad``.  Both models are
    Markov chains of variable order: the estimate for a context of k characters
    is mixed with that for its last k - 1, the more so the less the context was
    seen, down to even chances for 256 characters.  All tables here hold
    distinct grams, not urls.
    """
    known = F.sum("good").alias("good"), F.sum("bad").alias("bad")
    chances = None
    for size in range(1, GRAM + 1):
        tail = F.expr(f"right(gram, {size})")
        counts = seen.groupBy(tail.alias("gram")).agg(*known)
        context = counts.groupBy(F.expr(f"left(gram, {size - 1})").alias("context")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        joined = counts.join(context, F.expr(f"left(gram, {size - 1})") == F.col("context"))
        if chances is None:
            joined = joined.withColumns({"shorter_good": F.lit(1 / 256), "shorter_bad": F.lit(1 / 256)})
        else:
            shorter = chances.toDF("shorter", "shorter_good", "shorter_bad")
            joined = joined.join(shorter, F.expr(f"right(gram, {size - 1})") == F.col("shorter"))
        mixed = lambda side: (F.col(side) + SMOOTHING * F.col(f"shorter_{side}")) / (F.col(f"all_{side}") + SMOOTHING)
        chances = joined.select("gram", mixed("good").alias("good"), mixed("bad").alias("bad"))
    return chances.select("gram", (F.log("good") - F.log("bad")).alias("weight"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], false_rejections: float = 0.01) -> DataFrame:
    """Judge every url by the longest rule that fits it, and the others by language models of both kinds.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``score``, the log-likelihood ratio per character.  The urls that rules
    allow and block are the examples.  A fifth of them, by hash, stays out of
    the models and calibrates the threshold: at most ``false_rejections`` of the
    allowed ones among them score below it, and where both kinds lie apart, it
    is halfway between them.  Without examples of both kinds, or of held-out
    ones, nothing but rules blocks.  A null or empty url scores 0 and is allowed
    unless a rule blocks it.

    Each distinct url is scored once, however many pages have it.
    """
    host, path = host_and_path(F.col("url"))
    verdict = fitting_rule(rules, host, path)["verdict"]
    urls = pages.where("url != ''").groupBy("url").agg(F.count("*").alias("pages"))
    held = F.pmod(F.xxhash64("url", F.lit("held out")), F.lit(5)) == 0
    urls = stored(urls.select("url", "pages", verdict.alias("verdict"), held.alias("held")), "urls")
    # Splitting a url into grams is much work for few bytes, so it is spread over as many tasks as a shuffle.
    spread = urls.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "url")
    counted = lambda kind: F.when((F.col("verdict") == kind) & ~F.col("held"), F.col("pages")).otherwise(0)
    seen = spread.select(F.explode(grams(F.col("url"))).alias("gram"), counted("allow").alias("good"), counted("block").alias("bad"))
    weights = gram_weights(stored(seen.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "grams"))
    parts = spread.select("url", F.explode(grams(F.col("url"))).alias("gram")).hint("merge").join(weights, "gram")
    scores = stored(parts.groupBy("url").agg((F.sum("weight") / F.count("*")).alias("score")), "scores")
    example = lambda kind, held: (F.col("verdict") == kind) & (F.col("held") == held)
    bound = lambda kind, share: F.percentile_approx(F.when(example(kind, True), F.col("score")), share, 10_000)
    found = urls.join(scores, "url").agg(
        bound("allow", false_rejections).alias("allowed"), bound("block", 1 - false_rejections).alias("blocked"),
        F.count_if(example("allow", False)).alias("good"), F.count_if(example("block", False)).alias("bad"),
    ).first()
    least = float("-inf")
    if found["good"] and found["bad"] and None not in (found["allowed"], found["blocked"]):
        least = min(found["allowed"], (found["allowed"] + found["blocked"]) / 2)
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", fitting_rule(rules, F.col("host"), F.col("path")))
    by_model = F.when(F.col("score") < least, "block").otherwise("allow")
    return ruled.join(scores, "url", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), by_model).alias("verdict"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def filter_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages' urls."""
    return filter_urls(table(spark, folder, "pages"), RULES)
