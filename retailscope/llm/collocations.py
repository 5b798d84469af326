"""Phrase collocation mining: the word sequences that belong together in each language.

Phrases are counted in burst tries.  A task keeps one trie over word ids whose
leaves are hash containers of phrase endings; a container that grows too large
bursts into containers for each next word.  When a trie is full, its largest
subtrees are written out whole as sorted runs.  The runs of all tasks are dealt
out by phrase prefix, two words or, after very frequent pairs, three, and merged there.

A phrase can only be frequent if its words and word pairs are.  Two earlier
passes count those, and bit tables of a fixed size tell every task which ones can
be frequent.  A bit set by mistake costs time, never results: all counts are exact.

A word's id is a 64-bit hash of its language and text, so a trie needs no
dictionary that grows with the corpus.  Among a billion different words, the
chance that any two share an id is about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.words import Words, chunks, mix, split_words
from retailscope.operators.ranking import top_k_per_group
from retailscope.storage import run_table

#: ASCII characters that end a piece of text; phrases never reach across them.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
#: Words in the longest phrase.
LONGEST = 5
#: Bits in the tables of frequent words and pairs (8 MB each, sent to every task).
FILTER_BITS = 1 << 26
_BLOCK_BITS = 1 << 15
#: Word pairs, or phrases, that a task gathers before it adds up equal ones.
_GATHERED = 1 << 20
#: Entries in a container before it bursts, and in a trie before it writes subtrees out.
BURST_SIZE = 4096
TRIE_SIZE = 300_000
#: Occurrences of frequent pairs that one task merges on average; pairs with more are split by the next word.
PREFIX_SIZE = 1_000_000


def _split(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch, their ids, and whether each is followed by another word of its piece."""
    words = split_words(batch.column("text"), lower=True, separators=_SEPARATORS)
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()], np.uint64)
    seeds = seeds[langs.indices.to_numpy(zero_copy_only=False)]
    ids = np.maximum(mix(words.hashes() ^ seeds[words.text]), np.uint64(1))
    piece = np.cumsum(PIECE_ENDS[words.data])[words.starts] if len(words.starts) else words.starts
    followed = (words.text[1:] == words.text[:-1]) & (piece[1:] == piece[:-1])
    return words, ids, np.append(followed, False)[: len(ids)]


def _word_texts(words: Words, chosen: np.ndarray) -> pa.Array:
    sizes = words.ends[chosen] - words.starts[chosen]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    data = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[chosen] - offsets[:-1], sizes)]
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(data))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words, ids, _ = _split(batch)
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        langs = batch.column("lang").take(pa.array(words.text[first]))
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), langs, _word_texts(words, first), pa.array(counts)], ["word_id", "lang", "word", "n"])


class BitTable:
    """A set of 64-bit keys as bits; it may hold a key by mistake but never misses one."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> BitTable:
        at = F.col(column).bitwiseAND(FILTER_BITS - 1)
        blocks = keys.groupBy(F.shiftright(at, 15).alias("block")).agg(F.bitmap_construct_agg(at.bitwiseAND(_BLOCK_BITS - 1)).alias("bits"))
        bits = np.zeros((FILTER_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
        for row in blocks.toLocalIterator():
            bits[row.block] = np.frombuffer(row.bits, np.uint8)
        return cls(bits.ravel())

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _pair_keys(ids: np.ndarray) -> np.ndarray:
    return mix(ids[:-1] * np.uint64(3) + mix(ids[1:]))


def _count_pairs(frequent_words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = BitTable(frequent_words.value)
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["pair", "n"])

        for batch in chunks(batches):
            _, ids, followed = _split(batch)
            frequent = table.holds(ids)
            held.append(_pair_keys(ids)[followed[:-1] & frequent[:-1] & frequent[1:]])
            if sum(map(len, held)) > _GATHERED:
                yield counted()
        if held:
            yield counted()

    return run


class _Node(dict):
    """An inner node: next word -> node or container."""


class BurstTrie:
    """Counts of word sequences: nodes by word id above hash containers of endings.

    A sequence is ``LONGEST`` ids of eight bytes in a row, those after its end zero.
    """

    def __init__(self, burst: int = BURST_SIZE):
        self.root, self.burst = _Node(), burst
        self.sizes: dict[bytes, int] = {}

    def add(self, sequence: bytes, n: int) -> None:
        first = sequence[:8]
        parent, at = self.root, 8
        child = parent.get(first)
        while type(child) is _Node:
            parent, at = child, at + 8
            child = parent.get(sequence[at - 8 : at])
        word, ending = sequence[at - 8 : at], sequence[at:]
        if child is None:
            parent[word] = {ending: n}
        elif ending in child:
            child[ending] += n
            return
        else:
            child[ending] = n
            if len(child) > self.burst and len(ending) > 8:
                parent[word] = burst = _Node()
                for held, m in child.items():
                    burst.setdefault(held[:8], {})[held[8:]] = m
        self.sizes[first] = self.sizes.get(first, 0) + 1

    def largest(self, entries: int) -> list[bytes]:
        """First words of the largest subtrees, which together hold at least so many entries."""
        chosen = []
        for first in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if entries <= 0:
                break
            chosen.append(first)
            entries -= self.sizes[first]
        return chosen

    def take(self, firsts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Remove whole subtrees; their sequences in order, one row of ids each, and their counts."""
        keys: list[bytes] = []
        counts: list[int] = []

        def walk(node: dict, prefix: bytes) -> None:
            for word in sorted(node):
                if type(node) is _Node:
                    walk(node[word], prefix + word)
                else:
                    keys.append(prefix + word)
                    counts.append(node[word])

        for first in sorted(firsts):
            walk(self.root.pop(first), first)
            del self.sizes[first]
        return np.frombuffer(b"".join(keys), ">u8").reshape(-1, LONGEST), np.array(counts, np.int64)


def phrase_totals(rows: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Every phrase that begins one of the sorted sequences, with its count among them."""
    phrases, totals = [], []
    new = np.ones(len(rows), bool)
    new[1:] = rows[1:, 0] != rows[:-1, 0]
    for size in range(2, LONGEST + 1):
        new[1:] |= rows[1:, size - 1] != rows[:-1, size - 1]
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(counts, starts)
        whole = rows[starts, size - 1] != 0
        data = np.ascontiguousarray(rows[starts[whole], :size])
        offsets = np.arange(len(data) + 1, dtype=np.int32) * 8 * size
        phrases.append(pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
        totals.append(pa.array(sums[whole]))
    return pa.table([pa.concat_arrays(phrases), pa.concat_arrays(totals)], ["phrase", "n"])


def _runs(rows: np.ndarray, counts: np.ndarray, frequent: BitTable, parts: int) -> pa.RecordBatch:
    """Sorted sequences as one run for each prefix partition."""
    ids = rows.astype(np.uint64)
    prefix = mix(ids[:, 0] * np.uint64(3) + mix(ids[:, 1]))
    part = np.where(frequent.holds(prefix), mix(prefix + ids[:, 2]), prefix) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    part, rows, counts = part[order], rows[order], counts[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    columns = [pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary()) for values in (rows, counts)]
    return pa.RecordBatch.from_arrays([pa.array(part[np.concatenate([[0], cuts])].astype(np.int64)), *columns], ["part", "sequences", "counts"])


def _merge(min_count: int):
    """Phrases of one prefix partition, from all its runs; pairs may go on in other partitions."""

    def run(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("sequences").to_pylist()), ">u8").reshape(-1, LONGEST)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
        order = np.lexsort(rows.astype(np.uint64).T[::-1])
        found = phrase_totals(rows[order], counts[order])
        pair = np.asarray(pa.compute.binary_length(found["phrase"])) == 16
        return found.filter(pa.array(pair | (np.asarray(found["n"]) >= min_count)))

    return run


def _count_phrases(frequent_words, frequent_pairs, split_pairs, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, split, trie = BitTable(frequent_words.value), BitTable(frequent_pairs.value), BitTable(split_pairs.value), BurstTrie()
        held: list[np.ndarray] = []

        def insert() -> None:
            rows = np.concatenate(held)
            held.clear()
            keys = np.zeros(len(rows), np.uint64)
            for column in rows.T:
                keys = mix(keys * np.uint64(3) + column)
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            sequences = rows[first].astype(">u8").view(f"V{8 * LONGEST}").ravel().tolist()
            for sequence, n in zip(sequences, counts.tolist()):
                trie.add(sequence, n)

        for batch in chunks(batches):
            _, ids, followed = _split(batch)
            frequent = words.holds(ids)
            link = followed.copy()
            link[:-1] &= frequent[:-1] & frequent[1:] & pairs.holds(_pair_keys(ids))
            starts = np.flatnonzero(link)
            rows = np.zeros((len(starts), LONGEST), np.uint64)
            rows[:, 0], on = ids[starts], np.ones(len(starts), bool)
            for k in range(1, LONGEST):
                on = on & link[np.minimum(starts + k - 1, len(ids) - 1)]
                rows[on, k] = ids[starts[on] + k]
            held.append(rows)
            if sum(map(len, held)) > _GATHERED // 4:
                insert()
                if (entries := sum(trie.sizes.values())) > TRIE_SIZE:
                    yield _runs(*trie.take(trie.largest(entries - TRIE_SIZE // 2)), split, parts)
        if held:
            insert()
        if trie.sizes:
            yield _runs(*trie.take(list(trie.sizes)), split, parts)

    return run


def _one_word(column: str) -> Column:
    """A word id as the eight bytes that stand for it in a phrase."""
    return F.unhex(F.lpad(F.hex(column), 16, "0"))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of every language.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends into pieces, and
    those at spaces and tabs into words; null text is empty, null language ``und``.
    Phrases of 2 to 5 words that occur ``min_count`` times or more (``a``, overlaps
    included) are candidates.  A cut after the first words gives the counts ``l`` and ``r``
    of both parts and the score ``floor(1000 * a * n / (l * r))``, n being the language's
    words; the cut with the lowest score counts, the earliest among equal ones.  Phrases
    that only occur inside one longer phrase are left out.  The first ``top`` by score,
    count and text stay in each language.  Repeated rows count each time; a table without
    words gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = docs.mapInArrow(_count_words, "word_id long, lang string, word string, n long").groupBy("word_id", "lang", "word").agg(F.sum("n").alias("n"))
    words = run_table(words, "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= min_count)
    frequent_words = spark.sparkContext.broadcast(BitTable.of(words, "word_id").bits)

    pairs = docs.mapInArrow(_count_pairs(frequent_words), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = run_table(pairs.where(F.col("n") >= min_count), "pair-counts")
    parts = (pairs.agg(F.sum("n")).first()[0] or 0) // PREFIX_SIZE + 1
    filters = [spark.sparkContext.broadcast(BitTable.of(x, "pair").bits) for x in (pairs, pairs.where(F.col("n") > PREFIX_SIZE))]

    runs = docs.mapInArrow(_count_phrases(frequent_words, *filters, parts), "part long, sequences binary, counts binary")
    merged = runs.groupBy("part").applyInArrow(_merge(min_count), "phrase binary, n long").groupBy("phrase").agg(F.sum("n").alias("a"))
    phrases = run_table(merged.where(F.col("a") >= min_count), "phrase-counts")
    return _strongest(phrases, words.join(totals, "lang").withColumn("id", _one_word("word_id")), top)


def _strongest(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """Score the candidates, drop those inside an equally frequent longer one, and rank the rest."""
    longer = phrases.where(F.length("phrase") > 16)
    inner = longer.selectExpr("substring(phrase, 1, length(phrase) - 8) AS phrase", "a").union(longer.selectExpr("substring(phrase, 9) AS phrase", "a"))
    kept = phrases.join(inner, ["phrase", "a"], "left_anti")

    spelled = kept.select("phrase", F.posexplode(F.expr("transform(sequence(1, length(phrase), 8), i -> substring(phrase, i, 8))")).alias("at", "id")).join(words, "id")
    spelled = spelled.groupBy("phrase").agg(
        F.min("lang").alias("lang"), F.min("total").alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text"),
    )
    counts = phrases.union(words.select("id", "n"))
    cuts = kept.selectExpr("phrase", "a", "explode(sequence(1, length(phrase) div 8 - 1)) AS k")
    cuts = cuts.selectExpr("*", "substring(phrase, 1, 8 * k) AS head", "substring(phrase, 8 * k + 1) AS tail")
    cuts = cuts.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail").join(spelled, "phrase")
    score = F.expr("(CAST(1000 * a AS DECIMAL(38, 0)) * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    cuts = cuts.withColumn("score", score).groupBy("lang", "text", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = cuts.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = top_k_per_group(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
