"""URL filtering by rules and, where none fits, by the host's reputation.

The share of bad pages of a host is a beta-binomial posterior whose prior comes
from its registered domain, whose prior comes from the public suffix, whose
prior comes from all labelled pages. How strongly each level holds its members
together is estimated from the data. A host is blocked if even the cautious
lower bound of its bad share is too high, so hosts with little evidence pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlab.llm.exact_copies import ascii_lower
from wattlab.llm.storage import saved

#: Labels before a country code that belong to the public suffix, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Bounds of a prior's weight in pages, the bad share above which a host is blocked, and the standard deviations of the bound.
WEIGHTS, LIMIT, CAUTION = (0.5, 200.0), 0.5, 1.645


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """From the first `://` to the next `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _weight(members: DataFrame) -> Column:
    """Pages that a group's mean is worth as the prior of its members, by the method of moments over `n, bad, mean`."""
    found = members.filter("n > 0").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("members"),
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2)).alias("spread"),
        F.sum(F.col("mean") * (1 - F.col("mean"))).alias("chance"), F.sum(F.col("n") * F.col("mean") * (1 - F.col("mean"))).alias("most")).first()
    # Spread beyond chance between members, as a share of the largest possible.
    excess = max((found.spread or 0) - (found.chance or 0), 0)
    room = max((found.most or 0) - (found.chance or 0), 1e-9)
    return F.lit(min(max(room / excess - 1 if excess else WEIGHTS[1], WEIGHTS[0]), WEIGHTS[1]))


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior bad share of every `host` from pages with an outcome `bad` (true, false or null: not labelled).

    `bad_share_bound` also carries what is not known about the host's domain and
    suffix, so that a name without pages of its own is not condemned for others.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    labels = F.split("host", "[.]")
    wide = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL)
    depth = F.when(wide, 2).otherwise(1)
    hosts = saved(hosts.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("suffix", F.when(wide, F.substring_index("host", ".", -2)).otherwise(F.col("suffix")))
                  .withColumn("domain", F.when(depth == 2, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2))), "host-outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    mean = F.lit(((total.bad or 0) + 0.5) / ((total.n or 0) + 1))
    variance = F.lit(0.0)
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = list(dict.fromkeys([level, parent or level]))
        members = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        members = (members.withColumns({"mean": mean, "variance": variance}) if above is None else
                   members.join(above.select(F.col(parent), F.col("posterior").alias("mean"), "variance"), parent))
        weight = _weight(members)
        above = saved(members.withColumn("a", F.col("bad") + weight * F.col("mean")).withColumn("size", F.col("n") + weight)
                      .withColumn("posterior", F.col("a") / F.col("size"))
                      .withColumn("variance", F.col("posterior") * (1 - F.col("posterior")) / (F.col("size") + 1)
                                  + F.col("variance") * F.pow(weight / F.col("size"), 2)), "reputation")
    return above.select("host", F.col("posterior").alias("bad_share"), (F.col("posterior") - CAUTION * F.sqrt("variance")).alias("bad_share_bound"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", carry: list[str] | None = None) -> DataFrame:
    """Allow or block every URL: by the longest fitting rule, else by its host's reputation.

    A page is bad for its host's reputation if a rule blocks it; pages that no rule
    names count as good, since rules name what is known to be bad.

    Returns one row per input row: `doc` (the columns in `carry`, by default all),
    `host`, `path`, `rule` (null if none fits), `verdict`, `bad_share` and
    `bad_share_bound`. A null URL or one without `://` has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    rule = F.coalesce(*(F.when(r.fits(host, path), F.lit(r.host + r.path)) for r in ordered), F.lit(None).cast("string"))
    bad = F.coalesce(F.col("rule").isin([r.host + r.path for r in rules if r.verdict == "block"]), F.lit(False))
    found = (pages.select(F.struct(*(F.col(f"`{c}`") for c in carry or pages.columns)).alias("doc"), host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
             .withColumn("rule", rule).withColumn("bad", bad))
    blocked = F.when(F.col("rule").isNotNull(), F.col("bad")).otherwise(F.col("bad_share_bound") > LIMIT)
    return found.join(host_reputation(found.select("host", "bad")), "host").select(
        "doc", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "bad_share", "bad_share_bound")
