"""URL filter: host and path rules first, a character language model for the rest.

The URLs that the rules allow and block train two variable-order Markov models. A
character's probability follows from the longest context seen before it, smoothed with
the next shorter one. A URL without a rule is allowed when its mean log-likelihood
difference lies nearer to that of allowed URLs than to that of blocked ones. Everything
is a DataFrame expression; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

#: Verdict, and host with path, of each rule.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
ORDER = 3
#: An n-gram with a context is kept when it was seen so often, so more URLs always add some.
LEAST_SEEN = 3
#: A table of up to so many n-grams is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_GRAMS = 1_000_000
#: Weight of the shorter context, in characters.
PRIOR = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct ``rule``, ``verdict``; null without one."""
    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    tests = []
    for verdict, rule in ordered:
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests)


def _positions(urls: DataFrame) -> DataFrame:
    """One row per character of ``text``: ``g0`` the character, ``gk`` with k before it."""
    padded = F.concat(F.lit("\x02" * ORDER), "text", F.lit("\x03"))
    at = urls.withColumn("text", padded).withColumn(
        "at", F.explode(F.sequence(F.lit(ORDER + 1), F.length("text"))))
    return at.select(*[c for c in urls.columns if c != "text"],
                     *[F.substring("text", F.col("at") - k, F.lit(k + 1)).alias(f"g{k}")
                       for k in range(ORDER + 1)])


def fit_url_model(urls: DataFrame) -> list[DataFrame]:
    """Log ratio (allowed to blocked) per n-gram, one table for each order.

    ``urls`` has ``text`` and ``verdict`` (allow or block).
    """
    grams = _positions(urls).select("verdict", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"g{k}").alias("gram")) for k in range(ORDER + 1)
    ])).alias("of")).select("verdict", "of.*")
    def count(verdict: str) -> Column:
        return F.count(F.when(F.col("verdict") == verdict, 1)).cast("double").alias(verdict)
    counts = cut_lineage(grams.groupBy("k", "gram").agg(count("allow"), count("block")))
    total = counts.filter("k = 0").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"),
                                       F.count("*").alias("kinds")).first()
    if not total["allow"] or not total["block"]:
        return []
    model, shorter = [], None
    for k in range(ORDER + 1):
        own = counts.filter((F.col("k") == k)
                            & (F.col("allow") + F.col("block") >= (LEAST_SEEN if k else 1)))
        if k == 0:
            chances = own.select("gram", *[((F.col(v) + 1) / (total[v] + total["kinds"] + 1)).alias(v)
                                           for v in ("allow", "block")])
        else:
            context = F.substring("gram", 1, k)
            seen = (own.withColumn("context", context).groupBy("context")
                    .agg(F.sum("allow").alias("allow_n"), F.sum("block").alias("block_n")))
            below = shorter.select(F.col("gram").alias("suffix"), F.col("allow").alias("allow_p"),
                                   F.col("block").alias("block_p"))
            chances = (own.withColumn("context", context)
                       .withColumn("suffix", F.substring("gram", 2, k))
                       .join(seen, "context").join(below, "suffix")
                       .select("gram", *[((F.col(v) + PRIOR * F.col(f"{v}_p"))
                                          / (F.col(f"{v}_n") + PRIOR)).alias(v)
                                         for v in ("allow", "block")]))
        shorter = cut_lineage(chances)
        model.append(shorter.select(F.col("gram").alias(f"g{k}"),
                                    (F.log("allow") - F.log("block")).alias(f"r{k}")))
    return model


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``log_ratio`` of every row.

    Equal rows are scored once and returned as often as they came. A null URL has an empty
    host and path and is judged as such. Without allowed or without blocked URLs to learn
    from, a URL without a rule is allowed.
    """
    def described(df: DataFrame) -> DataFrame:
        host, path = split_url(F.col("url"))
        return (df.withColumn("host", host).withColumn("path", path)
                .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))

    text = F.concat("host", "path").alias("text")
    distinct = cut_lineage(pages.groupBy("page_id", "url").agg(F.count("*").alias("copies")))
    learned = described(distinct).filter("match IS NOT NULL").select(text, "match.verdict")
    model = fit_url_model(learned)
    if model:
        scored = _positions(described(distinct).select("page_id", "url", "copies", text))
        for k, table in enumerate(model):
            small = table.count() <= BROADCAST_GRAMS
            scored = scored.join(F.broadcast(table) if small else table, f"g{k}", "left")
        ratio = F.coalesce(*[f"r{k}" for k in range(ORDER, -1, -1)], F.lit(0.0))
        scored = scored.groupBy("page_id", "url", "copies").agg(F.avg(ratio).alias("log_ratio"))
        scored = cut_lineage(described(scored))
        means = {r["verdict"]: r["mean"] for r in scored.filter("match IS NOT NULL").groupBy(
            "match.verdict").agg(F.avg("log_ratio").alias("mean")).collect()}
        threshold = (means["allow"] + means["block"]) / 2
    else:
        scored, threshold = described(distinct).withColumn("log_ratio", F.lit(0.0)), 0.0
    judged = F.when(F.col("log_ratio") >= threshold, "allow").otherwise("block")
    return (scored.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", judged).alias("verdict"), "log_ratio"))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return filter_urls(raw_table(spark, sf_dir, "pages").select("page_id", "url"))
