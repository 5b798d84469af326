"""Near-duplicate documents: an exact Jaccard join on word n-grams.

A document is the set of its distinct n-grams ("tokens").  Two documents are
linked when the Jaccard similarity of their sets reaches a threshold.  The join
never compares all pairs:

1. One pass counts tokens in a fixed-size table of counters.  It only decides
   the order of tokens, rarest first, so its collisions cost time, never results.
2. Similar sets must share tokens among their rarest ones (their prefixes).
   Rare tokens are index keys on their own.  Frequent tokens are dealt into
   classes and indexed by combinations of two of one class; prefixes are longer
   by one token per class, so that two similar sets which share no rare token
   must share two frequent ones of some class.
3. Sets under one key are compared with the smallest of them, and the links
   found are contracted to components.  Keys that still join different components
   then draw one of their sets each, and the others are compared with that one;
   families whose members resemble only some of the others grow together here.
   Only keys that join different components even then are compared in full.  A
   large family of copies therefore costs about one comparison per member.
4. Candidates that differ in too many of 1,024 parity bits are dropped: every
   such bit stands for a token that only one of the two sets has.
5. Every other candidate is verified on the whole sets.

Equal sets count once, under a 64-bit fingerprint, before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.words import chunks, mix, range_hashes, split_words
from retailscope.operators.components import star_components
from retailscope.storage import run_table

#: Counters for the frequency order of tokens (four bytes each, sent to every task).
COUNTERS = 1 << 22
_SLICES = 64
#: Ids of documents sent to every task at most, to pick the texts to verify; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_PARITY_WORDS = 16
#: Sets below this size index all tokens singly.
_SMALL = 64


def token_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; fewer words count as one n-gram."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    at, grams = words.grams(hashes, size)
    first, cuts = words.first, np.searchsorted(at, words.first)
    for i in range(len(texts)):
        if cuts[i] < cuts[i + 1]:
            yield np.unique(grams[cuts[i] : cuts[i + 1]], return_counts=True)[0]  # sorts, which is faster here than plain unique's hashing
        elif first[i] < first[i + 1]:
            yield range_hashes(hashes[first[i] : first[i + 1]], np.array([0]), np.array([first[i + 1] - first[i]]))
        else:
            yield np.empty(0, np.uint64)


def _fingerprint(tokens: np.ndarray) -> int:
    return int(mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64).astype(np.int64))


_SURVEY = ["doc_id", "n_shingles", "set_id", "parity", "slice", "counts"]


def _parity(tokens: np.ndarray) -> np.ndarray:
    """For each of 1,024 groups of tokens, whether the set has an odd number of them; as 16 integers."""
    odd = np.bincount(((tokens >> np.uint64(24)) % np.uint64(64 * _PARITY_WORDS)).astype(np.int64), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _survey(size: int):
    """Per document its set's size and fingerprint; per task its counts of tokens, in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNTERS, np.uint32), set()
        for batch in chunks(batches):
            sizes, prints, parities = [], [], []
            for tokens in token_sets(batch.column("text"), size):
                sizes.append(len(tokens))
                prints.append(_fingerprint(tokens))
                parities.append(_parity(tokens))
                if prints[-1] not in seen:
                    seen.add(prints[-1])
                    np.add.at(counts, (tokens % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(parities, pa.list_(pa.int64())), none.cast(pa.int32()), none.cast(pa.binary())],
                _SURVEY,
            )
        if seen:
            none = pa.nulls(_SLICES).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.nulls(_SLICES).cast(pa.list_(pa.int64())), pa.array(range(_SLICES), pa.int32()), pa.array([x.tobytes() for x in np.split(counts, _SLICES)], pa.binary())],
                _SURVEY,
            )

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // _SLICES, np.uint64)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.uint32)
    total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table({"slice": table.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _classes(n: int) -> int:
    """Classes of frequent tokens for a pair whose larger set has ``n`` tokens; 0 below ``_SMALL``."""
    return 0 if n < _SMALL else (1 << (n.bit_length() - 1)) // 32


def _index_keys(tokens: np.ndarray, counts: np.ndarray, frequent: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one set and, for each, the place of its last token in the set's order."""
    n = len(tokens)
    amount = counts[(tokens % np.uint64(len(counts))).astype(np.int64)]
    prefix = n - -(-percent * n // 100) + 1
    classes = sorted({_classes(n), _classes(100 * n // percent)})
    longest = min(n, prefix + classes[-1])
    order = np.lexsort((tokens, amount))[:longest]
    tokens, often = tokens[order], amount[order] > frequent
    if classes[0] == 0 or not often.any():
        alone = np.arange(longest)
        keys, places = [tokens], [alone]
    else:
        alone = np.flatnonzero(~often)
        keys, places = [tokens[alone]], [alone]
    for number in classes:
        if not number:
            continue
        at = np.flatnonzero(often[: prefix + number])
        kind = (tokens[at] >> np.uint64(40)) % np.uint64(number)
        at = at[np.argsort(kind, kind="stable")]
        kind = np.sort(kind)
        for step in range(1, len(at)):
            same = np.flatnonzero(kind[step:] == kind[:-step])
            if not len(same):
                break
            a, b = at[same], at[same + step]
            keys.append(mix(tokens[a] * np.uint64(3) + mix(tokens[b] + np.uint64(number))))
            places.append(b)
    return np.concatenate(keys), np.concatenate(places)


def _index(size: int, counts, frequent: int, percent: int):
    """Index keys of every set; its size and the key's place share one integer, which keeps the shuffle small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in chunks(batches):
            columns: list[list[np.ndarray]] = [[], [], []]
            for tokens in token_sets(batch.column("text"), size):
                if not len(tokens) or (set_id := _fingerprint(tokens)) in seen:
                    continue
                seen.add(set_id)
                keys, places = _index_keys(tokens, counts.value, frequent, percent)
                for column, values in zip(columns, (keys.astype(np.int64), np.full(len(keys), set_id), (len(tokens) << 32) + places)):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in columns], ["key", "set_id", "size_place"])

    return run


def _similar(size: int, percent: int):
    """The pairs whose whole texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "left"):
            near = []
            for x, y in zip(token_sets(batch.column("left"), size), token_sets(batch.column("right"), size)):
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y]), return_counts=True)[0])
                near.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _possible(a: str, b: str, percent: int) -> str:
    """SQL condition: sets ``a`` and ``b``, which share a key, can still be similar."""
    larger = f"greatest({a}.n, {b}.n)"
    classes = f"if({larger} < {_SMALL}, 0, shiftleft(1, int(floor(log2({larger})))) div 32)"
    need = f"ceil({percent} * ({a}.n + {b}.n) / {100 + percent})"
    return f"""100 * least({a}.n, {b}.n) >= {percent} * {larger}
        and {a}.place <= {a}.n - {need} + {classes} and {b}.place <= {b}.n - {need} + {classes}"""


def _near(a: str, b: str, percent: int) -> str:
    """SQL condition: the parity bits of sets ``a`` and ``b`` allow them to be similar."""
    apart = " + ".join(f"bit_count({a}.p{i} ^ {b}.p{i})" for i in range(_PARITY_WORDS))
    return f"{100 + percent} * ({apart}) <= {100 - percent} * ({a}.n + {b}.n)"


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose whole sets are similar enough."""
    pairs = run_table(pairs, "candidates")
    sides = pairs.select(F.col("a").alias("set_id"), F.lit(True).alias("left"), F.lit(False).alias("right"))
    sides = sides.union(pairs.select("b", F.lit(False), F.lit(True))).groupBy("set_id").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    holders = sets.join(sides, "set_id").groupBy("set_id", "left", "right").agg(F.min("doc_id").alias("doc_id"))
    holders = run_table(holders, "holders")
    if holders.count() <= BROADCAST_IDS:
        holders = F.broadcast(holders)
    # Texts take less room in a shuffle than the sets made from them.
    texts = docs.join(holders, "doc_id")
    left, right = (texts.where(x).select(F.col("set_id").alias(y), F.col("text").alias(x)) for x, y in (("left", "a"), ("right", "b")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_similar(size, percent), "a long, b long")


def _undecided(index: DataFrame, links: DataFrame) -> DataFrame:
    """The rows (key, set_id, ...) under keys that join different components, with their component."""
    joined = star_components(links, "a", "b").withColumnRenamed("node", "set_id")
    rows = index.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    ends = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return rows.join(ends, "key", "left_semi")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document, one component per family of near copies.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Documents link when ``100 * shared >= percent * united`` over
    their sets of ``size``-word n-grams; ``component_id`` is the smallest id
    reached by links.  A text of fewer words is one n-gram; null, empty and blank
    texts have none and link with nothing.  Repeated ids keep one row each and
    share the component of every text they carry.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    survey = run_table(docs.mapInArrow(_survey(size), "doc_id long, n_shingles long, set_id long, parity array<long>, slice int, counts binary"), "token-survey")
    sets = survey.where("slice is null").select("doc_id", "n_shingles", "set_id")
    # Plain columns: the join condition over them stays small enough to be compiled.
    bits = [f"p{i}" for i in range(_PARITY_WORDS)]
    outlines = survey.where("n_shingles > 0").groupBy("set_id").agg(F.max("n_shingles").alias("n"), *(F.max(F.get("parity", F.lit(i))).alias(x) for i, x in enumerate(bits)))
    slices = survey.where("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(_add_counts, "slice int, counts binary")
    counts = np.concatenate([np.frombuffer(bytes(x.counts), np.uint32) for x in slices.orderBy("slice").collect()] or [np.zeros(COUNTERS, np.uint32)])
    frequent = int(8 * counts.mean()) + 64

    index = docs.mapInArrow(_index(size, spark.sparkContext.broadcast(counts), frequent, percent), "key long, set_id long, size_place long")
    one_key = Window.partitionBy("key")
    index = index.withColumns({"hub": F.min(F.struct("set_id", "size_place")).over(one_key), "last": F.max("set_id").over(one_key), "sharing": F.count("*").over(one_key)})
    index = run_table(index.where("hub.set_id < last").drop("last"), "shared-tokens")
    parts = "CAST(shiftright({0}size_place, 32) AS INT) AS n, CAST({0}size_place & 4294967295 AS INT) AS place"
    index = index.selectExpr("key", "sharing", f"struct(set_id, {parts.format('')}) AS own", f"struct(hub.set_id, {parts.format('hub.')}) AS hub", "set_id")

    hubs = index.where("set_id != hub.set_id").where(_possible("own", "hub", percent))
    hubs = hubs.select(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
    hubs = hubs.join(outlines.alias("x"), F.expr("a = x.set_id")).join(outlines.alias("y"), F.expr("b = y.set_id")).where(_near("x", "y", percent))
    links = run_table(_verified(hubs.select("a", "b"), docs, sets, size, percent), "hub-links")

    # The only pair under a key of two sets has been compared.
    split = _undecided(index.where("sharing > 2").select("key", "set_id", "own.place"), links).distinct().join(outlines, "set_id")
    split = run_table(split, "split-tokens")
    draw = F.max(F.struct(F.xxhash64("key", "set_id").alias("drawn"), "set_id", "n", "place", "component", *bits)).over(one_key)
    drawn = split.alias("x").withColumn("y", draw).where("x.component != y.component").where(_possible("x", "y", percent)).where(_near("x", "y", percent))
    drawn = drawn.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    links = run_table(links.union(_verified(drawn, docs, sets, size, percent)), "drawn-links")

    split = run_table(_undecided(split.drop("component"), links), "rest-tokens")
    possible = f"x.key = y.key and x.set_id < y.set_id and x.component != y.component and {_possible('x', 'y', percent)} and {_near('x', 'y', percent)}"
    rest = split.alias("x").join(split.alias("y"), F.expr(possible)).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    more = _verified(rest, docs, sets, size, percent)

    # Documents join through the smallest document of their set, and sets through their links.
    first = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    by_set = links.union(more).join(first.toDF("a", "left"), "a").join(first.toDF("b", "right"), "b").select("left", "right")
    copies = sets.where("n_shingles > 0").join(first, "set_id").where("doc_id != first").select(F.col("first").alias("left"), F.col("doc_id").alias("right"))
    found = star_components(by_set.union(copies), "left", "right").withColumnRenamed("node", "doc_id")
    return sets.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near copies: of each family, the one with the smallest id stays."""
    families = near_duplicates(docs, id_col, text_col, size, percent)
    gone = run_table(families.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)), "near-copies")
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
