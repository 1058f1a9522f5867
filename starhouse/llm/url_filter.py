"""URL filtering by rules and by the reputation of hosts.

Rules decide the pages they fit. All others are judged by what their host serves: how
many of its pages hold readable text. A host with few pages says little by itself,
so its rate is shrunk towards that of its registered domain, the domain's towards its
suffix and the suffix's towards all pages. Each step is a beta-binomial posterior whose
prior weight is estimated from how much the rates at that level differ. A page that no
rule fits is blocked if even the upper bound of its host's posterior is low. Rules are
no outcomes: what they say of some paths says nothing about the rest of a host.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.storage import saved, table

#: Action, host and path of each rule.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Common suffixes of several labels under which domains are registered. All others count as one label.
SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "org.nz", "co.jp", "ne.jp", "or.jp",
    "co.kr", "com.cn", "com.tw", "com.hk", "com.sg", "co.in", "co.id", "co.il", "co.za", "com.br", "com.ar", "com.mx", "com.tr", "com.pl",
)
#: Posterior standard deviations above the mean, and the rate that must be reached there.
_DEVIATIONS = 1.64
_LEAST_RATE = 0.5
#: Pages with fewer words are no outcome. Readable text has letters in that share of its words
#: and no more than that share of its characters in lines that stood before.
_LEAST_WORDS = 50
_LEAST_LETTERED = 0.8
_MOST_REPEATED = 0.2
_UNSEEN = re.compile(r"<(script|style|title)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (
        F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
        F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")),
    )


def readable(page: str | None) -> bool | None:
    """Whether the text of a whole HTML page reads like text; None if it is too short to tell."""
    lines = [" ".join(line.split()) for line in html.unescape(_TAG.sub("\n", _UNSEEN.sub("\n", page or ""))).split("\n")]
    words = [word for line in lines for word in line.split()]
    if len(words) < _LEAST_WORDS:
        return None
    lettered = sum(any(map(str.isalpha, word)) for word in words)
    size, once = sum(map(len, lines)), sum(map(len, set(lines)))
    return lettered >= _LEAST_LETTERED * len(words) and size - once <= _MOST_REPEATED * size


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = pa.array([readable(x.as_py()) for x in batch.column(1)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0), good.cast(pa.int32())], names=["host", "good"])


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    suffixes: tuple[str, ...] = SUFFIXES,
) -> DataFrame:
    """Allow or block every page.

    Returns one row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (host and path
    of the longest rule that fits, or null), ``verdict`` and ``bound``, the upper bound of
    the host's reputation. A rule fits its host and all subdomains if the path starts with
    the rule's. Null and odd urls have an empty host, which is judged like any other.
    Where neither the host nor its domain and suffix have an outcome, ``bound`` is null and
    every page is allowed that no rule blocks; without a column ``html_col`` that is so for all.
    """
    host, path = url_parts(F.col(url_col))
    parted = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rule = action = F.lit(None).cast("string")
    for what, site, start in sorted(rules, key=lambda x: len(x[1] + x[2])):  # the longest comes to stand first
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(start)
        rule, action = F.when(fits, site + start).otherwise(rule), F.when(fits, what).otherwise(action)
    ruled = parted.withColumn("rule", rule).withColumn("action", action)
    page = F.col(html_col) if html_col in pages.columns else F.lit(None)
    outcomes = pages.select(host.alias("host"), page.cast("string").alias("html")).mapInArrow(_outcomes, "host string, good int")
    bounds = saved(host_reputation(outcomes, suffixes), "url-reputation")
    verdict = F.coalesce("action", F.when(F.col("bound") < _LEAST_RATE, "block").otherwise("allow"))
    return ruled.join(bounds, "host", "left").select(id_col, "host", "path", "rule", verdict.alias("verdict"), "bound")


def site_parts(host: Column, suffixes: tuple[str, ...] = SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; the domain has one label more than the suffix."""
    labels, size = F.split(host, r"\."), F.lit(1)
    for n in sorted({x.count(".") + 1 for x in suffixes}):
        known = [x for x in suffixes if x.count(".") + 1 == n]
        size = F.when(F.concat_ws(".", F.slice(labels, -n, n)).isin(known), n).otherwise(size)
    domain = F.when(F.size(labels) > size + 1, F.concat_ws(".", F.slice(labels, -size - 1, size + 1))).otherwise(host)
    return domain, F.concat_ws(".", F.slice(labels, -size, size))


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """``host, bound``: the upper posterior bound of each host's rate of good pages.

    ``outcomes`` has a row for each page, with ``good`` 1, 0, or null where it is not known.
    The bound is null if nothing is known of the host's whole suffix.
    """
    domain, suffix = site_parts(F.col("host"), suffixes)
    hosts = saved(
        outcomes.groupBy("host")
        .agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
        .withColumn("domain", domain)
        .withColumn("suffix", suffix),
        "url-hosts",
    )
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    rate = F.lit(((total.good or 0) + 0.5) / ((total.n or 0) + 1))
    level = hosts.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    level = level.withColumn("prior", F.when(F.col("n") > 0, rate))
    suffixes = _shrunk(level).select("suffix", F.col("rate").alias("prior"))
    level = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    domains = _shrunk(saved(level.join(suffixes, "suffix"), "url-domains")).select("domain", F.col("rate").alias("prior"))
    shrunk = _shrunk(saved(hosts.join(domains, "domain"), "url-shrunk"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + F.col("n") + 1))
    return shrunk.select("host", (F.col("rate") + _DEVIATIONS * spread).alias("bound"))


def _shrunk(level: DataFrame) -> DataFrame:
    """Add ``rate``, the posterior mean, and ``weight``, that of the prior in outcomes.

    The weight follows from moments: the squared distances of the rates from their priors,
    less what chance alone would make of them.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    apart = F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)
    sums = level.where("n > 0").agg(F.sum(F.col("n") * apart).alias("seen"), F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("most")).first()
    more = max((sums.seen or 0) - (sums.chance or 0), 1e-9)
    weight = F.lit(float(min(max((sums.most or 0) / more, 1), 1000)))
    return level.withColumn("weight", weight).withColumn(
        "rate", (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
    )


def filter_pages(spark: SparkSession, location: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(table(spark, location, "pages"), RULES)
