"""Judging web pages by their URL: rules first, then a character model.

Rules for hosts and paths decide what they cover. The URLs that they decide are also the examples from
which two character models learn, one of accepted and one of rejected URLs. Any other URL is scored by the
mean difference of the log-likelihoods of its characters, and compared with a calibrated threshold. A
character's likelihood rests on as many characters before it as the examples have seen together.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormgauge.llm.tables import read, stored

#: A rule holds for its host with all subdomains, and paths that begin like its own.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Characters that the models tell apart; ^ is the border of a URL, ~ any other character, 0 any digit.
ALPHABET = "^~0abcdefghijklmnopqrstuvwxyz./-_"
#: How many observations the next shorter context is worth.
SMOOTHING = 2.0
#: Characters of context at most.
LONGEST = 6


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path. Both are empty for a null or a text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _windows(shapes: DataFrame) -> DataFrame:
    """``shapes`` with a row for each character of ``shape``, as ``window``: it and those before it."""
    at = F.sequence(F.lit(1), F.length("shape") - LONGEST)
    return shapes.select("*", F.explode(F.transform(at, lambda i: F.substring("shape", i, F.lit(LONGEST + 1)))).alias("window"))


def character_gains(seen: DataFrame) -> DataFrame:
    """``window, gain``: how much likelier the last character of each window is after the others in accepted
    than in rejected URLs, as a difference of logarithms.

    ``seen`` has each window once, with ``n_good`` and ``n_bad``, how often the examples have it. A context
    seldom seen leans on the next shorter one, and one never seen is worth as much as that; the shortest
    leans on equal chances.
    """
    shorter = None
    for n in range(LONGEST + 1):
        grams = seen.groupBy(F.right("window", F.lit(n + 1)).alias("gram")).agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
        if shorter is None:
            grams = grams.withColumns({"good": F.lit(1 / len(ALPHABET)), "bad": F.lit(1 / len(ALPHABET))})
        else:
            grams = grams.withColumn("rest", F.right("gram", F.lit(n))).join(shorter.withColumnRenamed("gram", "rest"), "rest")
        context = Window.partitionBy(F.substring("gram", 1, n))  # as many rows as the alphabet has letters
        shorter = grams.select("gram", *[
            ((F.col(f"n_{side}") + SMOOTHING * F.col(side)) / (F.sum(f"n_{side}").over(context) + SMOOTHING)).alias(side)
            for side in ("good", "bad")])
    return shorter.select(F.col("gram").alias("window"), (F.log("good") - F.log("bad")).alias("gain"))


def url_scores(urls: DataFrame) -> DataFrame:
    """``shape, score, n_good, n_bad, held`` for each distinct ``shape`` of ``urls``: the mean gain over its
    characters, how many URLs the rules accepted and rejected, and whether the models learned without them.
    ``decided`` is ``allow``, ``block`` or null."""
    # Four fifths of the examples train the models, the others set the threshold.
    held = F.pmod(F.xxhash64("shape"), F.lit(5)) == 0
    shapes = urls.groupBy("shape").agg(F.count_if(F.col("decided") == "allow").alias("n_good"), F.count_if(F.col("decided") == "block").alias("n_bad"))
    shapes = stored(shapes.select("*", held.alias("held"), F.monotonically_increasing_id().alias("number")), "url-shapes")
    learned = lambda n: F.sum(F.when(F.col("held"), 0).otherwise(F.col(n))).alias(n)
    seen = stored(_windows(shapes).groupBy("window").agg(learned("n_good"), learned("n_bad")), "url-windows")
    gains = stored(character_gains(seen), "url-gains")
    scores = _windows(shapes).select("number", "window").join(gains, "window").groupBy("number").agg(F.avg("gain").alias("score"))
    # Stored, as they are used twice, and so that a join can split a URL that very many pages share.
    return stored(shapes.join(scores, "number").select("shape", "score", "n_good", "n_bad", "held"), "url-scores")


def threshold(scores: DataFrame) -> float:
    """The score as many standard deviations below the mean of accepted URLs as above that of rejected ones,
    by those that the models haven't seen. Without both kinds it is minus infinity."""
    sums = [F.sum(F.col(n) * value).alias(f"{n}_{i}") for n in ("n_good", "n_bad")
            for i, value in enumerate((F.lit(1.0), F.col("score"), F.col("score") ** 2))]
    totals = scores.filter("held").agg(*sums).first()
    if not (totals.n_good_0 and totals.n_bad_0):
        return float("-inf")
    (a, wide_a), (b, wide_b) = ((s / n, max(0.0, q / n - (s / n) ** 2) ** 0.5) for n, s, q in (totals[:3], totals[3:]))
    return (a * wide_b + b * wide_a) / (wide_a + wide_b) if wide_a + wide_b else (a + b) / 2


def judged(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``pages`` (``page_id``, ``url``).

    The model reads all that follows ``://``, the query string too. A URL without a host fits no rule, and the
    model judges it like any other. Where the rules decide no accepted or no rejected URL, nothing can be
    learned and the rest is allowed. Repeated and null ids and other columns don't matter.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    decided = reduce(lambda rest, x: F.when(F.col("rule") == x[0], x[1]).otherwise(rest), rules.items(), F.lit(None).cast("string"))
    known = "abcdefghijklmnopqrstuvwxyz./_-"  # the hyphen last, or it makes a range
    told = F.coalesce(F.regexp_replace("url", "(?s)^.*?://", ""), F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(ascii_lower(told), "[0-9]", "0"), f"[^0{known}]", "~")
    urls = (urls.withColumn("rule", _rule(F.col("host"), F.col("path"), rules)).withColumn("decided", decided)
            .withColumn("shape", F.concat(F.lit("^" * LONGEST), shape, F.lit("^"))).drop("url"))
    scores = url_scores(urls)
    verdict = F.coalesce("decided", F.when(F.col("score") >= threshold(scores), "allow").otherwise("block"))
    return urls.join(scores.select("shape", "score"), "shape", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judged(read(spark, base_dir, "pages"))
