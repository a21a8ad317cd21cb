"""URL filtering: host and path rules decide, and character models judge what no rule covers.

Two variable-order Markov models, one over accepted and one over rejected URLs, each predict
the next character from the longest context they know. Their log-likelihood difference per
character, cut at a point calibrated on held-out URLs, gives the verdict.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
# Characters outside the model's alphabet share what is left of 256 equally likely ones.
UNIFORM = 1 / 256


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for hosts equal to or below ``host`` whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
         UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


class CharacterModel:
    """Witten-Bell smoothed character model: each context backs off to one character less."""

    def __init__(self, urls: list[str], order: int = ORDER):
        self.order = order
        self.counts: Counter[str] = Counter()
        for url in urls:
            padded = "\x02" * order + url + "\x03"
            for i in range(order, len(padded)):
                self.counts.update(padded[i - n:i + 1] for n in range(order + 1))
        self.total: Counter[str] = Counter()
        self.distinct: Counter[str] = Counter()
        for gram, n in self.counts.items():
            self.total[gram[:-1]] += n
            self.distinct[gram[:-1]] += 1

    def log_probability(self, url: str) -> float:
        """Natural log probability of the URL and its end, per character."""
        padded, log_p = "\x02" * self.order + url + "\x03", 0.0
        for i in range(self.order, len(padded)):
            p = UNIFORM
            for n in range(self.order + 1):
                seen = self.total.get(padded[i - n:i])
                if not seen:
                    break
                new = self.distinct[padded[i - n:i]]
                p = (self.counts.get(padded[i - n:i + 1], 0) + new * p) / (seen + new)
            log_p += math.log(p)
        return log_p / (len(url) + 1)


@dataclass(frozen=True)
class UrlClassifier:
    """Accepts a URL whose likelihood ratio reaches ``cut``."""

    accepted: CharacterModel
    rejected: CharacterModel
    cut: float = 0.0

    def ratio(self, url: str) -> float:
        return self.accepted.log_probability(url) - self.rejected.log_probability(url)

    def accepts(self, url: str) -> bool:
        return self.ratio(url) >= self.cut


def fit_url_classifier(accepted: list[str], rejected: list[str],
                       held_out: int = 4) -> UrlClassifier:
    """Fit both models and calibrate the cut on every ``held_out``-th URL of either list.

    The cut is the one at which the two error rates on held-out URLs have the least sum; of
    equally good ones, the lowest. Without held-out URLs of both kinds it is 0.
    """
    def rest(urls: list[str]) -> list[str]:
        return [u for i, u in enumerate(urls) if i % held_out]

    fitted = UrlClassifier(CharacterModel(rest(accepted)), CharacterModel(rest(rejected)))
    good = sorted(map(fitted.ratio, accepted[::held_out]))
    bad = sorted(map(fitted.ratio, rejected[::held_out]))
    if not good or not bad:
        return fitted
    points = pd.Series(sorted({*good, *bad, 0.0}))
    errors = (points.map(lambda c: sum(x < c for x in good) / len(good)
                         + sum(x >= c for x in bad) / len(bad)))
    return UrlClassifier(fitted.accepted, fitted.rejected, float(points[errors.idxmin()]))


def labelled_sample(urls: DataFrame, verdict: str, size: int) -> list[str]:
    """At most ``size`` distinct URLs with this verdict, chosen by hash."""
    rows = (urls.filter(F.col("verdict") == verdict).select("url").distinct()
            .orderBy(F.xxhash64("url"), "url").limit(size).collect())
    return [r.url for r in rows]


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                rules: tuple[UrlRule, ...] = RULES, sample: int = 3000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The models learn from at most ``sample`` URLs of either verdict that the rules decided.
    A null URL, or one without ``://``, has an empty host and path, fits no rule and is
    judged as an empty string. If the rules decide no URL of one kind, everything else is
    allowed. Repeated rows are judged alike; other columns are dropped.
    """
    urls = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"),
                        url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    urls = urls.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    decided = urls.select("url", "fit.verdict").filter("verdict is not null")
    accepted = labelled_sample(decided, "allow", sample)
    rejected = labelled_sample(decided, "block", sample)
    classifier = fit_url_classifier(accepted, rejected) if accepted and rejected else None

    @F.pandas_udf("string")
    def judge(url: pd.Series, ruled: pd.Series) -> pd.Series:
        return pd.Series([
            r if r is not None else
            "allow" if classifier is None or classifier.accepts(u or "") else "block"
            for u, r in zip(url, ruled, strict=True)], dtype=object)

    return urls.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                       judge("url", "fit.verdict").alias("verdict"))
