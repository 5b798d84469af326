"""Language-model scores of documents, from a weighted backoff automaton.

The model is an n-gram model over all training texts.  The sequences of up to
``order - 1`` words seen in training are the automaton's states.  A state has an arc for
every word seen after it, weighted with the word's smoothed log probability, and a failure
arc to the state one word shorter, weighted with what backing off costs.  Scoring
reads a text once from left to right, carries the state along and adds up weights.

The model grows with the corpus, so no task holds all of it.  Documents are dealt into
blocks of bounded size.  A block asks for the n-grams that it contains and
brings its own training counts of them; these meet the counts of all other blocks
in one shuffle, and the totals go back.  From them a task builds the part of the
automaton that its documents can reach.

Words and n-grams are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.words import chunks, mix, split_words

#: Text bytes in a block; a task needs about twenty times as much while it scores one.
BLOCK_BYTES = 16_000_000
#: Strength of the shorter context in the counts of a longer one.
BACKOFF_STRENGTH = 20.0
#: Words that are scored in one go; a longer text is continued from the state before.
_STRETCH = 256
_END = np.uint64(0x9E3779B97F4A7C15)


def _extend(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(grams * np.uint64(3) + mix(words))


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The word ids of all texts, each text closed by an end token, and where texts begin."""
    ids, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in chunks(iter(table.to_batches())):
        words = split_words(batch.column("text"), lower=True)
        counts = np.bincount(words.text, minlength=len(batch)) + 1
        tokens = np.full(counts.sum(), _END)
        tokens[np.arange(len(words.text)) + words.text] = words.hashes()
        ids.append(tokens)
        sizes.append(counts)
    return np.concatenate(ids), np.cumsum(np.concatenate(sizes))


def _grams(tokens: np.ndarray, text: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every size, the keys of all n-grams within texts and the positions of their first words."""
    keys, at = tokens, np.arange(len(tokens))
    yield keys, at
    for size in range(2, order + 1):
        inside = at + size - 1 < len(tokens)
        inside[inside] = text[at[inside]] == text[at[inside] + size - 1]
        keys, at = keys[inside], at[inside]
        keys = _extend(keys, tokens[at + size - 1])
        yield keys, at


def _text_of(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _request(order: int, parts: int):
    """Per block, size and key range: the sorted keys of its n-grams and their training counts in the block."""
    bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)

    def run(table: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(table)
        text = _text_of(offsets)
        training = table.column("training").to_numpy()[text].astype(bool)
        rows = []
        for size, (keys, at) in enumerate(_grams(tokens, text, order), 1):
            wanted = np.unique(keys, return_counts=True)[0]  # sorts, which is faster here than plain unique's hashing
            counts = np.zeros(len(wanted), np.uint32)
            learnt, n = np.unique(keys[training[at]], return_counts=True)
            counts[np.searchsorted(wanted, learnt)] = n
            cuts = np.concatenate([[0], np.searchsorted(wanted, bounds), [len(wanted)]])
            rows += [(part, size, wanted[a:b].tobytes(), counts[a:b].tobytes()) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        part, size, keys, counts = zip(*rows) if rows else ([], [], [], [])
        block = pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64())
        return pa.table([block, pa.array(part, pa.int64()), pa.array(size, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], ["block", "part", "size", "keys", "counts"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Replace every block's counts by the totals of all blocks; for one size and key range."""
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")]
    counts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counts")]
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(where, np.concatenate(counts), len(distinct)).astype(np.uint64)
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    totals = [x.astype(np.uint32 if totals.max() < 1 << 32 else np.uint64).tobytes() for x in np.split(totals[where], cuts)]
    return pa.table([table.column("block"), table.column("part"), table.column("size"), pa.array(totals, pa.binary()), pa.array(list(map(len, keys)), pa.int64())], ["block", "part", "size", "totals", "n"])


class BackoffAutomaton:
    """The states, arcs and failure arcs that a run of texts can reach.

    ``ends[k][i]`` is the number of the (k + 1)-gram that ends at token i, and ``counts[k]`` holds
    the training counts by such numbers.  A (k + 1)-gram seen in training is an arc from the
    state of its first k words.  While a text is read, the state is known by how many
    of the last words it stands for.
    """

    def __init__(self, ends: list[np.ndarray], counts: list[np.ndarray], samples: list[np.ndarray], n_tokens: int, n_distinct: int, strength: float = BACKOFF_STRENGTH):
        """``samples[k]`` gives for each (k + 1)-gram one token where it ends."""
        self.ends, self.seen = ends, [x > 0 for x in counts]
        chances = [(counts[0] + 1.0) / (n_tokens + n_distinct + 1.0)]
        self.failure = []
        for k in range(1, len(ends)):
            before = counts[k - 1].astype(float)
            self.failure.append(np.log10(strength / (before + strength)))
            chances.append((counts[k] + strength * chances[k - 1][ends[k - 1][samples[k]]]) / (before[ends[k - 1][samples[k] - 1]] + strength))
        self.arcs = [np.log10(x) for x in chances]

    def read(self, state: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Read the tokens ``at``, one for each state; changes the states and returns the weights on the way."""
        weight, following = np.zeros(len(at)), np.full(len(at), -1)
        for k in range(len(self.ends) - 1, 0, -1):
            here = np.flatnonzero((state == k) & (following < 0))
            arc = self.ends[k][at[here]]
            exists = self.seen[k][arc]
            taken, failed = here[exists], here[~exists]
            weight[taken] += self.arcs[k][arc[exists]]
            following[taken] = min(k + 1, len(self.ends) - 1)
            weight[failed] += self.failure[k - 1][self.ends[k - 1][at[failed] - 1]]
            state[failed] = k - 1
        here = np.flatnonzero(following < 0)
        word = self.ends[0][at[here]]
        weight[here] += self.arcs[0][word]
        following[here] = np.minimum(self.seen[0][word], len(self.ends) - 1)
        state[:] = following
        return weight

    def score(self, offsets: np.ndarray) -> np.ndarray:
        """Log10 probability of every text; text i has the tokens from ``offsets[i]`` to ``offsets[i + 1]``.

        All texts are read side by side.  A state depends on the last ``order - 1`` words
        only, so a long text is read in stretches that begin so many words earlier.
        """
        begins = np.concatenate([np.arange(a, b, _STRETCH) for a, b in zip(offsets, offsets[1:])] or [np.empty(0, np.int64)])
        owner = np.searchsorted(offsets, begins, side="right") - 1
        ends = np.minimum(begins + _STRETCH, offsets[owner + 1])
        at = np.maximum(begins - len(self.ends) + 1, offsets[owner])
        order = np.argsort(at - ends, kind="stable")
        begins, owner, lengths, at = begins[order], owner[order], (ends - at)[order], at[order]
        state, sums = np.zeros(len(at), np.int64), np.zeros(len(at))
        for step in range(lengths.max(initial=0)):
            n = np.searchsorted(-lengths, -step)
            sums[:n] += np.where(at[:n] + step >= begins[:n], self.read(state[:n], at[:n] + step), 0)
        return np.bincount(owner, sums, len(offsets) - 1)


def _score(order: int, n_tokens: int, n_distinct: int, strength: float):
    def run(docs: pa.Table, totals: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(docs)
        text = _text_of(offsets)
        answers = sorted(zip(*(totals.column(x).to_pylist() for x in ("size", "part", "n", "totals"))))
        ends, counts, samples = [], [], []
        for size, (keys, at) in enumerate(_grams(tokens, text, order), 1):
            _, first, numbers = np.unique(keys, return_index=True, return_inverse=True)
            ends.append(np.zeros(len(tokens), np.int32))
            ends[-1][at + size - 1] = numbers
            samples.append(at[first] + size - 1)
            counts.append(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint32 if len(x) == 4 * n else np.uint64) for s, _, n, x in answers if s == size)]))
        known, n = counts[0][ends[0]], len(docs)
        base = np.log10((known + 1.0) / (n_tokens + n_distinct + 1.0))
        score = BackoffAutomaton(ends, counts, samples, n_tokens, n_distinct, strength).score(offsets)
        return pa.table(
            [
                docs.column("doc_id"), docs.column("training"), pa.array(np.diff(offsets)), pa.array(np.bincount(text, known > 0, n).astype(np.int64)),
                pa.array(np.bincount(text, base, n)), pa.array(score),
            ],
            ["doc_id", "training", "n_tokens", "n_known", "base_score", "score"],
        )

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words, counts = np.unique(_tokens(pa.Table.from_batches([batch]))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def score_documents(
    docs: DataFrame, training: Column, order: int = 2, strength: float = BACKOFF_STRENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``training`` tells which documents the model learns from; null means no.  Words are runs of
    characters other than ASCII white space, with A-Z lower-cased; every text, also a
    null or empty one, closes with an end token.  ``base_score`` is the log10 probability of the text
    under add-one word frequencies, ``score`` that of the n-gram model, whose shorter contexts count as
    ``strength`` observations in a longer one.  ``n_known`` counts the tokens seen in training, and
    ``train_tokens`` all tokens of the training texts.  Repeated rows are scored, and learnt from,
    each time.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    words = docs.where("training").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1

    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    wanted = dealt.groupBy("block").applyInArrow(_request(order, blocks), "block long, part long, size int, keys binary, counts binary")
    totals = wanted.groupBy("part", "size").applyInArrow(_add_up, "block long, part long, size int, totals binary, n long")
    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score(order, known.tokens, known.distinct, strength), "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "training", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")
