"""URL filter: block and allow rules, indexed by their rarest literal token.

A rule is a pattern over host and path. Its literal tokens (host labels and whole path segments) must
all occur in any URL it fits, so it is filed under the token that the fewest URLs have. A URL's own
tokens then fetch the few rules worth trying, and only those run their regular expressions. The rule
list is given by the caller and travels to the executors; the table of URLs is read twice, once to
count the rules' tokens and once to judge, and is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import read_table

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
TOKEN_BREAKS = re.compile(r"[./\-_]+")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the beginning of a path, as in ``example.com/de/``.

    The rule fits that host and its subdomains. ``*`` in the pattern stands for any characters but ``/``.
    """

    action: str
    pattern: str

    @property
    def regex(self) -> str:
        host, slash, path = self.pattern.partition("/")
        part = lambda text: "[^/]*".join(map(re.escape, text.split("*")))
        return rf"(?:[^/]*\.)?{part(host)}{part(slash + path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every URL has which the rule fits; the path's last one may go on in the URL."""
        host, slash, path = self.pattern.partition("/")
        pieces = re.sub(r"[^./\-_]*\*[^./\-_]*", "*", host) + slash + re.sub(r"[^./\-_]*\*[^./\-_]*|[^./\-_]*$", "*", path)
        return [t for t in dict.fromkeys(TOKEN_BREAKS.split(pieces.lower())) if t and t != "*"]


#: Hosts and sections that publish link farms; further rules go in the same form.
DEFAULT_RULES = (Rule("block", "*spam*.example.org/"), Rule("block", "*spam*.example.com/"),
                 Rule("block", "*spam*.example.net/"))


def url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a missing URL or one without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(url_part(url, HOST), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty for a missing URL or one without ``://``."""
    return url_part(url, PATH)


def url_tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.concat(host, path)), r"[./\-_]+"))


def build_index(urls: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """Every rule under its token that the fewest rows of ``urls`` (host, path) have; one without tokens under ''."""
    wanted = sorted({t for r in rules for t in r.tokens})
    found = F.explode(F.filter(url_tokens(F.col("host"), F.col("path")), lambda t: t.isin(wanted)))
    count = {r["token"]: r["count"] for r in urls.select(found.alias("token")).groupBy("token").count().collect()}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (count.get(t, 0), t), default=""), []).append(rule)
    return index


def judge_urls(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` (host, path and other columns) with ``rule`` and ``action`` of the longest rule that fits.

    Both are null where none fits. Of equally long rules, the one listed first wins.
    """
    index, order = build_index(urls, rules), {r: i for i, r in enumerate(rules)}

    @F.pandas_udf("rule string, action string")
    def longest_fit(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        compiled = cache(lambda rule: re.compile(rule.regex, re.DOTALL))  # only rules that some URL fetches
        for hosts, paths in parts:
            found = []
            for url in hosts + paths:
                tokens = {"", *TOKEN_BREAKS.split(url.lower())}
                fits = [r for t in tokens if t in index for r in index[t] if compiled(r).match(url)]
                best = min(fits, key=lambda r: (-len(r.pattern), order[r]), default=None)
                found.append((best.pattern, best.action) if best else (None, None))
            yield pd.DataFrame(found, columns=["rule", "action"])

    return urls.withColumn("_fit", longest_fit("host", "path")).select(
        *urls.columns, F.col("_fit.rule").alias("rule"), F.col("_fit.action").alias("action"))


#: Publishing decisions on whole sections of the crawled domains.
SECTION_RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"),
                 Rule("allow", "org/fr/"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL may be used: by the section rule that fits, else by the default rules, else yes."""
    url = F.col("url")
    pages = read_table(spark, source_dir, "pages").select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    by_section = judge_urls(pages, list(SECTION_RULES)).withColumnsRenamed({"rule": "section", "action": "decided"})
    return judge_urls(by_section, list(DEFAULT_RULES)).select(
        "page_id", "host", "path", F.col("section").alias("rule"),
        F.coalesce("decided", "action", F.lit("allow")).alias("verdict"), F.col("rule").alias("default_rule"))
