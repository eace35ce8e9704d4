"""URL filters: fixed rules first, then the reputation of the host.

A host's reputation is the share of its labelled pages that are bad, shrunk towards its
registered domain, the domain's towards the suffix, and the suffix's towards all pages.
How strongly each level shrinks is estimated from how much shares differ within it
(empirical Bayes, beta-binomial).  A page is blocked if its host's share of bad pages
lies above a limit with high posterior probability, so few labels never block a host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased, else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment, else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as (text, verdict), or null.

    ``rules`` is a short curated list; it becomes part of the expression.
    """
    fits = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.text)):
        own = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(own, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _shrunk(level: DataFrame) -> DataFrame:
    """``level`` (name, n, bad, and its parent's ``mean``) with ``a`` and ``b`` of its posterior.

    The prior has the parent's mean.  Its weight w comes from the level as a whole: with
    n_i pages and share p_i, the squared distances from the parent's mean m are expected
    to sum to  sum m(1-m) (1 + (n_i - 1) / (w + 1)) / n_i.
    """
    spread = F.expr("mean * (1 - mean)")
    seen, chance, more = level.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2)),
        F.sum(spread / F.col("n")),
        F.sum(spread * (F.col("n") - 1) / F.col("n")),
    ).first()
    share = min(max((seen - chance) / more if more else 0.0, 1e-4), 0.5)  # 1 / (w + 1)
    weight = 1 / share - 1
    return (
        level.withColumn("a", weight * F.col("mean") + F.col("bad"))
        .withColumn("b", weight * (1 - F.col("mean")) + F.col("n") - F.col("bad"))
        .drop("mean")
    )


def host_reputation(outcomes: DataFrame, sureness: float = 1.645) -> DataFrame:
    """(host, n, bad, share, lowest) from rows of (host, bad); a null ``bad`` is unlabelled.

    ``share`` is the posterior mean of the host's share of bad pages and ``lowest`` its
    lower bound, ``sureness`` posterior deviations below.
    """
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = stored(counts.select("host", "n", "bad", _domain(F.col("host")).alias("domain"), _suffix(F.col("host")).alias("suffix")), "host-outcomes")

    def level(name: str, *parent: str) -> DataFrame:
        return hosts.groupBy(F.col(name).alias("name"), *parent).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def below(name: str, parents: DataFrame, parent: str) -> DataFrame:
        means = parents.select(F.col("name").alias(parent), F.expr("a / (a + b)").alias("mean"))
        return level(name, parent).join(means, parent).drop(parent)

    n, bad = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    suffixes = stored(_shrunk(level("suffix").withColumn("mean", F.lit((bad + 1) / (n + 2)))), "suffixes")
    domains = stored(_shrunk(below("domain", suffixes, "suffix")), "domains")
    own = _shrunk(below("host", domains, "domain"))
    share = F.col("a") / (F.col("a") + F.col("b"))
    deviation = F.sqrt(share * (1 - share) / (F.col("a") + F.col("b") + 1))
    return own.select(
        F.col("name").alias("host"), "n", "bad", share.alias("share"), F.greatest(share - sureness * deviation, F.lit(0.0)).alias("lowest")
    )


def judge_pages(
    pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = RULES, most_bad: float = 0.5, sureness: float = 1.645
) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share, lowest_bad_share) of every page.

    ``labels`` gives doc_id (the page_id) and quality, 0 for a bad page; a page may have
    no label or several.  The longest fitting rule decides; without one, a page is
    blocked if its host's share of bad pages is surely above ``most_bad``.  A null url,
    or one without ``://``, has an empty host and path, which have a reputation like any
    other host.  Repeated rows stay; other columns are left out.
    """
    judged = stored(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), "page-urls")
    outcomes = judged.join(
        labels.where("quality is not null").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).cast("int").alias("bad")), "page_id"
    )
    reputation = stored(host_reputation(judged.select("host", F.lit(None).cast("int").alias("bad")).union(outcomes.select("host", "bad")), sureness), "host-reputation")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("lowest") > most_bad, "block").otherwise("allow")
    return (
        judged.withColumn("fits", rule)
        .join(reputation, "host")
        .select(
            "page_id", "host", "path", F.col("fits.text").alias("rule"), F.coalesce("fits.verdict", own).alias("verdict"),
            F.col("share").alias("bad_share"), F.col("lowest").alias("lowest_bad_share"),
        )
    )
