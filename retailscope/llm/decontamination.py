"""Benchmark decontamination: an exact containment join of benchmark windows and documents.

A benchmark item is a sequence of overlapping windows of words.  Each window is a
row of short shingles; a document contains the window if it has all of them at
consecutive places.  The join is prefix-filtered: shingles are ordered by how
often the documents hold them, and since a window must be contained whole, its
rarest shingle alone is enough to propose every place where it can occur.  Each
place is then verified against the whole window.  Only the shingles that the
benchmark and a document share ever leave the document's row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.storage import run_table

#: Benchmark shingles (eight bytes each) sent to every task at most; more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000
_SHINGLE = 5


def benchmark_words(text: Column) -> Column:
    """Words of ASCII letters and digits and all characters beyond ASCII, with A-Z lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """The hash of every run of ``size`` words, in order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(F.lit(size), w, *(F.get(words, i + k) for k in range(1, size))))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, length, size, tokens): the distinct windows of all items as rows of shingles."""
    words = items.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = words.withColumns({"length": F.least(F.size("words"), F.lit(window)), "size": F.least(F.size("words"), F.lit(_SHINGLE))})
    tokens = F.coalesce(*(F.when(F.col("size") == k, _shingles(F.col("words"), k)) for k in range(1, _SHINGLE + 1)))
    sized = sized.select("item_id", "length", "size", tokens.alias("all"))
    per_window = F.col("length") - F.col("size") + 1
    starts = F.sequence(F.lit(1), F.size("all") - per_window + 1)
    return sized.select("item_id", "length", "size", F.explode(F.transform(starts, lambda i: F.slice("all", i, per_window))).alias("tokens")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every document.

    ``benchmark`` has ``item_id`` and ``text``.  An item's windows are its runs of
    ``window`` words, or the whole of a shorter item; ``n_hit`` counts the
    document's words inside any window's occurrence, and ``item_ids`` lists the
    items concerned as sorted strings.  A document is contaminated when a
    twentieth of its words or more are hit.  Null, empty and blank texts have no
    words and hit nothing.  Rows that repeat an id are taken as one document whose
    ``n_words`` is the largest.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), benchmark_words(F.col(text_col)).alias("words"))
    windows = run_table(_windows(benchmark, window), "benchmark-windows").withColumn("window_id", F.xxhash64("size", "length", "tokens"))
    items = windows.select("window_id", "item_id").distinct()
    windows = windows.select("window_id", "size", "length", "tokens").distinct()
    wanted = windows.select(F.explode("tokens").alias("token")).distinct()
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)
    # One scan finds the shingles shared with the benchmark; short items add their own sizes.
    sizes = sorted({_SHINGLE, *(x["size"] for x in windows.select("size").distinct().collect())})
    found = None
    for size in sizes:
        part = docs.select("doc_id", F.posexplode(_shingles(F.col("words"), size)).alias("at", "token")).join(wanted, "token")
        found = part if found is None else found.union(part)
    found = run_table(found.distinct(), "shared-shingles")

    amount = found.groupBy("token").agg(F.count("*").alias("amount"))
    ranked = windows.select("window_id", "length", F.size("tokens").alias("n_tokens"), F.posexplode("tokens").alias("offset", "token")).join(amount, "token", "left")
    # A window with a shingle that no document holds occurs nowhere: it sorts first and finds no partner.
    rarest = ranked.groupBy("window_id", "length", "n_tokens").agg(F.min(F.struct(F.coalesce("amount", F.lit(0)), "offset", "token")).alias("prefix"))
    places = found.join(rarest.select("*", F.col("prefix.token").alias("token")), "token")
    places = places.select("doc_id", "window_id", "length", "n_tokens", (F.col("at") - F.col("prefix.offset")).alias("start")).where("start >= 0")
    expected = places.join(windows.select("window_id", F.posexplode("tokens").alias("offset", "token")), "window_id")
    exact = (
        expected.withColumn("at", F.col("start") + F.col("offset"))
        .join(found, ["doc_id", "at", "token"])
        .groupBy("doc_id", "window_id", "start", "length", "n_tokens")
        .count()
        .where("count = n_tokens")
    )
    exact = run_table(exact.select("doc_id", "window_id", "start", (F.col("start") + F.col("length")).alias("stop")), "benchmark-hits")

    earlier = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("stop") - F.greatest("start", F.coalesce("covered", F.lit(0))), F.lit(0))
    hits = exact.select("doc_id", "start", "stop").distinct().withColumn("covered", F.max("stop").over(earlier)).groupBy("doc_id").agg(F.sum(fresh).alias("n_hit"))
    named = exact.join(items, "window_id").groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (
        docs.groupBy("doc_id")
        .agg(F.max(F.size("words")).cast("long").alias("n_words"))
        .join(hits.join(named, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce(20 * F.col("n_hit") >= F.col("n_words"), F.lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that aren't contaminated, all columns unchanged."""
    report = contamination(docs, benchmark, window, id_col, text_col)
    gone = run_table(report.where("contaminated").select(F.col("doc_id").alias(id_col)), "contaminated")
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
