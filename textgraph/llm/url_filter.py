"""Judge page addresses: host and path rules first, then a list of blocked addresses.

Rules are few and become one expression. The list may be long: a blocked Bloom filter of
its canonical addresses lets most pages through at once, and only possible hits are
shuffled to an exact hash join with the list, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.llm.bloom import add_possible

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only say where a visitor came from.
TRACKING = "utm_[a-z]*|ref|fbclid|gclid"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, ``www.`` or ``m.``, default port, fragment, tracking
    parameters or closing slash. Null without ``://``."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)"))), "&")
    address = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(F.instr(url, "://") > 0, address)


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (host, path, verdict) that fits, as a struct ``rule, verdict``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], blocked: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``blocked`` has a column ``url``; a page that no rule fits is blocked if its canonical
    address is listed and allowed otherwise. Null addresses have empty host and path and
    are allowed.
    """
    listed = blocked.select(canonical_url(F.col("url")).alias("listed")).where("listed is not null").distinct()
    judged = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        canonical_url(F.col("url")).alias("_address"))
    judged = judged.withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))
    open_address = F.when(F.col("_rule").isNull(), F.col("_address"))
    judged = add_possible(judged.withColumn("_address", open_address), "_address", listed, "listed", "_possible")
    certain = judged.where("not _possible").withColumn("listed", F.lit(None).cast("string"))
    checked = judged.where("_possible").join(listed, F.col("_address") == F.col("listed"), "left")
    return certain.unionByName(checked).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.when(F.col("listed").isNotNull(), "block").otherwise("allow")).alias("verdict"))
