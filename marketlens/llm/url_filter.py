"""Accept or reject URLs by rules and, where none fits, by character language models.

URLs that the rules decide teach two Markov models of characters, one for allowed and one for
blocked URLs. They don't see what the rules look at. Each predicts a character from up to five before it and leans on shorter contexts
where a long one is rare (Witten-Bell smoothing). An undecided URL is allowed if its
log-likelihood ratio per character reaches a threshold, calibrated on decided URLs that the
models have not seen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import store

#: Host (its subdomains too), path prefix, verdict. The longest rule that fits wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
VERDICTS = ("allow", "block")

#: A gram is a character after so many others.
CONTEXT = 5
#: What a model without any URL expects of each character.
UNIFORM = 1 / 128
#: Ratios are summed in whole parts of a nat, so that their order does not matter.
RATIO_PARTS = 10_000
#: Ratios are told apart to this many parts of a nat when the threshold is calibrated.
RATIO_STEPS = 200


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A-Z lower-cased host, and path, of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*(
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in longest_first))


def _plain(url: Column, host: Column, path: Column, rules=RULES) -> Column:
    """What the models read of a URL: lower case, all digits alike, and nothing that a rule looks at.

    The rules' hosts, or else the last label of a host, and a path's first folder are left out, as
    they would only repeat the rules' verdicts.
    """
    hosts = "|".join(re.escape(h) for h in sorted({r[0] for r in rules}, key=lambda h: (-len(h), h)))
    own_host = F.regexp_replace(host, rf"(^|\.)(?:{hosts}|[^.]*)$", "$1")
    rest = F.regexp_extract(url, r"(?s)://[^?#]*(.*)$", 1)
    known = F.when(host != "", F.concat(own_host, F.regexp_replace(path, "^/[^/]*/", "/"), rest)).otherwise(F.coalesce(url, F.lit("")))
    return F.translate(F.lower(known), "123456789", "000000000")


def _grams(plain: Column) -> Column:
    """The gram that ends at each character; blanks stand before the first."""
    padded = F.concat(F.lit(" " * CONTEXT), F.translate(plain, " ", "_"))
    places = F.when(F.length(plain) > 0, F.sequence(F.lit(1), F.length(plain))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda place: F.substring(padded, place, F.lit(CONTEXT + 1)))


def log_ratios(urls: DataFrame) -> DataFrame:
    """``gram, parts``: the log-likelihood ratio, allowed against blocked, of every gram in ``urls``.

    ``urls`` has ``plain`` and ``verdict``; those with a null verdict teach nothing.
    """
    counts = store(urls.select("verdict", F.explode(_grams(F.col("plain"))).alias("gram")).groupBy("gram").agg(
        *(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in VERDICTS)), "grams")
    table = None
    for length in range(1, CONTEXT + 2):
        level = counts.groupBy(F.substring("gram", CONTEXT + 2 - length, length).alias("gram")).agg(*(F.sum(v).alias(v) for v in VERDICTS))
        context = Window.partitionBy(F.substring("gram", 1, length - 1))
        level = level.withColumns({f"all_{v}": F.sum(v).over(context) for v in VERDICTS} | {
            f"kinds_{v}": F.count(F.when(F.col(v) > 0, 1)).over(context) for v in VERDICTS})
        if table is None:
            level = level.withColumns({f"shorter_{v}": F.lit(UNIFORM) for v in VERDICTS})
        else:
            level = level.withColumn("ending", F.substring("gram", 2, length - 1)).join(
                table.select(F.col("gram").alias("ending"), *(F.col(f"p_{v}").alias(f"shorter_{v}") for v in VERDICTS)), "ending")
        table = level.select("gram", *(
            F.when(F.col(f"all_{v}") == 0, F.col(f"shorter_{v}")).otherwise(
                (F.col(v) + F.col(f"kinds_{v}") * F.col(f"shorter_{v}")) / (F.col(f"all_{v}") + F.col(f"kinds_{v}"))).alias(f"p_{v}")
            for v in VERDICTS))
    return table.select("gram", F.round((F.log("p_allow") - F.log("p_block")) * RATIO_PARTS).cast("long").alias("parts"))


def mean_ratios(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``scored, ratio``: the log-likelihood ratio per character of each different ``plain`` that is not empty."""
    grams = urls.select("plain").distinct().select(F.col("plain").alias("scored"), F.explode(_grams(F.col("plain"))).alias("gram"))
    return grams.join(ratios, "gram").groupBy("scored").agg((F.sum("parts") / F.count("*") / RATIO_PARTS).alias("ratio"))


def calibrate(scored: DataFrame) -> float:
    """The threshold on ``ratio`` that best tells the verdicts of ``scored`` apart; 0 without both kinds."""
    steps = scored.groupBy(F.floor(F.col("ratio") * RATIO_STEPS).alias("step")).agg(
        *(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in VERDICTS))
    below, everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    blocked = F.try_divide(F.coalesce(F.sum("block").over(below), F.lit(0)), F.sum("block").over(everything))
    allowed = F.try_divide(F.coalesce(F.sum("allow").over(below), F.lit(0)), F.sum("allow").over(everything))
    best = (steps.withColumn("right", blocked - allowed).where("right is not null")
            .orderBy(F.desc("right"), "step").select("step").first())
    return best[0] / RATIO_STEPS if best else 0.0


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, ratio`` for every row of ``pages`` (page_id, url).

    ``rule`` is null where the models decide. A null or empty URL has ratio 0. Where the rules
    decide no URLs of one kind, that model is uniform and the threshold 0.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), _plain(F.col("url"), host, path, rules).alias("plain"))
    judged = store(parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), "urls")
    unseen = F.pmod(F.xxhash64("plain"), F.lit(5)) == 0
    ratios = log_ratios(judged.select("plain", F.when(~unseen, F.col("fit.verdict")).alias("verdict")))
    means = store(mean_ratios(judged, ratios), "url_ratios")
    judged = judged.join(means, judged["plain"] == means["scored"], "left").withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
    threshold = calibrate(judged.where(F.col("fit").isNotNull() & unseen).select("fit.verdict", "ratio"))
    return judged.select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(F.col("ratio") >= threshold, "allow").otherwise("block")).alias("verdict"), "ratio")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the stored pages."""
    return judge_urls(read(spark, folder, "pages"))
