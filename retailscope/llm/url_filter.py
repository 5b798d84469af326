"""URL filters: site rules first, boosted trees over the look of a URL for the rest."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.boosted_trees import BoostedTrees, fit_trees

#: Labelled URLs used to fit the trees, at most; chosen by a hash of the URL.
TRAINING_ROWS = 20_000
#: Host suffixes are counted in so many groups, by hash.
SUFFIX_GROUPS = 1024

_FEATURES = ["length", "host_length", "path_length", "depth", "host_labels", "digit_share", "hyphens", "entropy", "parameters", "longest_label", "suffix_allowed"]


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path: from the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    A rule such as ``("example.org/es/", "block")`` fits its host and all its
    subdomains where the path starts with the rule's.  ``rules`` is a short list of
    decisions made by people; it becomes part of the query.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda x: -len(x[0])):
        site, _, start = rule.partition("/")
        here = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        fits.append(F.when(here, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _suffix_group(host: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -1)), F.lit(SUFFIX_GROUPS)).cast("int")


def url_features(urls: list[str | None], hosts: list[str], groups: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """One row of ``_FEATURES`` per URL."""
    rows = np.zeros((len(urls), len(_FEATURES)))
    for row, url, host in zip(rows, urls, hosts):
        url = url or ""
        data = np.frombuffer(url.encode(), np.uint8)
        share = np.unique(data, return_counts=True)[1] / max(len(data), 1)
        rest = url.partition("://")[2]
        place, _, query = rest.partition("?")
        labels = host.split(".")
        row[:-1] = (
            len(url),
            len(host),
            len(place) - len(host),
            place.count("/"),
            len(labels),
            ((data >= 48) & (data <= 57)).mean() if len(data) else 0,
            host.count("-"),
            -(share * np.log2(share)).sum(),
            query.count("=") + query.count("&"),
            max(map(len, labels)),
        )
    rows[:, -1] = allowed[groups]
    return rows


def fit_url_trees(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[BoostedTrees, np.ndarray]:
    """Trees, and the allowed share by host suffix, from ``labelled``: ``url`` and ``allowed`` (0 or 1).

    Suffix shares count every labelled URL; the trees see at most
    ``training_rows`` of them.  Without labelled URLs every URL is allowed.
    """
    labelled = labelled.where("url is not null and allowed in (0, 1)").select("url", "allowed", url_host(F.col("url")).alias("host")).withColumn("suffix", _suffix_group(F.col("host")))
    counted = labelled.groupBy("suffix").agg(F.sum("allowed").alias("good"), F.count("*").alias("n")).collect()
    share = sum(x["good"] for x in counted) / max(sum(x["n"] for x in counted), 1) if counted else 1.0
    allowed = np.full(SUFFIX_GROUPS, share)
    for x in counted:
        allowed[x["suffix"]] = (x["good"] + 10 * share) / (x["n"] + 10)
    rows = labelled.orderBy(F.xxhash64("url"), "url", "allowed").limit(training_rows).toArrow().to_pydict()
    features = url_features(rows["url"], rows["host"], np.array(rows["suffix"], np.int64), allowed)
    return fit_trees(features, np.array(rows["allowed"], float), [0] * len(_FEATURES), depth=3), allowed


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row.

    The longest fitting rule decides; the trees decide URLs that no rule fits.
    ``labelled`` trains them; by default the URLs that rules decide are the labelled
    ones.  Null URLs and those without ``://`` have an empty host and path.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = urls.withColumn("site", site_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = urls.where("site is not null").select("url", (F.col("site.verdict") == "allow").cast("int").alias("allowed"))
    trees, allowed = fit_url_trees(labelled)

    @F.arrow_udf("double")
    def score(url: pa.Array, host: pa.Array, group: pa.Array) -> pa.Array:
        return pa.array(trees.score(url_features(url.to_pylist(), host.to_pylist(), np.asarray(group, np.int64), allowed)))

    judged = urls.withColumn("score", score("url", "host", _suffix_group(F.col("host"))))
    verdict = F.coalesce("site.verdict", F.when(F.col("score") >= 0.5, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "site.rule", verdict.alias("verdict"), "score")
