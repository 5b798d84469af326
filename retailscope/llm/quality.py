"""Quality rules for documents: fixed limits and boosted trees over text statistics.

Statistics are array operations over a batch of texts.  The trees learn from
labelled documents which statistics mark poor text; constraints keep more
symbols, shouting or repetition from ever raising a document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.boosted_trees import BoostedTrees, fit_trees
from retailscope.llm.words import CHUNK_BYTES, WHITE_SPACE, Words, mix, split_words

#: Labelled documents used to fit the trees, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000

#: Features of the trees, and whether each may only lower the score (-1) or move it freely (0).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "upper_share": -1,
    "digit_share": 0,
    "exclamation_share": -1,
    "bar_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "same_next_word_share": -1,
    "distinct_word_share": 0,
    "words_per_line": 0,
}
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_NEWLINE = np.arange(256) == 0x0A


def _is(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _per_text(words: Words, marks: np.ndarray) -> np.ndarray:
    """Marked bytes in each text."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[words.offsets[1:]] - sums[words.offsets[:-1]]


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are only equal within one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns ``_COUNTS``) and tree features (columns ``FEATURES``) of each text."""
    words, n = split_words(texts), len(texts)
    hashes, data = words.hashes(), words.data
    n_words = np.bincount(words.text, minlength=n)
    characters = (data & 0xC0) != 0x80
    word_chars = _per_text(words, characters & ~WHITE_SPACE[data])
    n_symbols = _per_text(words, _is("#*$%&|<>")[data])

    lines = split_words(texts, separators=_NEWLINE)
    filled = np.concatenate([[0], np.cumsum(~WHITE_SPACE[data])])
    full = filled[lines.ends] > filled[lines.starts]
    line_text = lines.text[full]
    n_lines = np.bincount(line_text, minlength=n)
    _, firsts = np.unique(_own(lines.hashes()[full], line_text), return_index=True)
    n_dup_lines = n_lines - np.bincount(line_text[firsts], minlength=n)

    at, grams = words.grams(hashes, 8)
    _, which, times = np.unique(_own(grams, words.text[at]), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    cover = np.bincount(again, minlength=len(hashes) + 8) - np.bincount(again + 8, minlength=len(hashes) + 8)
    n_repeat_words = np.bincount(words.text[np.cumsum(cover)[: len(hashes)] > 0], minlength=n)

    _, firsts = np.unique(_own(hashes, words.text), return_index=True)
    distinct = np.bincount(words.text[firsts], minlength=n)
    same = words.text[1:][(hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])]
    w, c = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = [
        np.log1p(n_words),
        word_chars / w,
        n_symbols / c,
        _per_text(words, _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")[data]) / c,
        _per_text(words, _is("0123456789")[data]) / c,
        _per_text(words, _is("!")[data]) / c,
        _per_text(words, _is("|")[data]) / w,
        n_dup_lines / np.maximum(n_lines, 1),
        n_repeat_words / w,
        np.bincount(same, minlength=n) / w,
        distinct / w,
        n_words / np.maximum(n_lines, 1),
    ]
    return np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], 1), np.stack(features, 1)


def _in_pieces(texts: pa.Array):
    """Slices of ``texts`` of bounded size, so that memory doesn't follow the batch."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0), np.int64)
    block = np.cumsum(sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> BoostedTrees:
    """Fit the trees to at most ``training_rows`` documents labelled 1 (good) or 0 (poor).

    Rows without a label are ignored.  Only statistics of the chosen documents
    reach the driver; the broadcast side has at most ``training_rows`` ids.
    """

    def features(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                _, rows = text_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("label"), *(pa.array(x) for x in rows.T)], ["label", *FEATURES])

    chosen = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(training_rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id").select("label", "text")
    rows = texts.mapInArrow(features, "label double, " + ", ".join(f"{x} double" for x in FEATURES)).toArrow()
    table = np.stack([rows.column(x).to_numpy() for x in FEATURES], 1)
    order = np.lexsort((rows.column("label").to_numpy(), *table.T))
    return fit_trees(table[order], rows.column("label").to_numpy()[order], list(FEATURES.values()))


def judge_quality(text: Column, trees: BoostedTrees, cutoff: float = 0.5) -> Column:
    """A struct of the text's counts, ``base_failed``, ``score`` and ``kept``.

    Words are runs of characters other than ASCII white space.  A text fails the
    fixed limits with fewer than 20 words, or when over 30 % of its words lie in
    8-word windows that it has twice or more.  ``kept`` is false for those, else
    whether the trees' score reaches ``cutoff``.  Null counts as empty.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{x}: long" for x in _COUNTS) + ", base_failed: boolean, score: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [text_statistics(x) for x in _in_pieces(texts)]
        counts = np.concatenate([np.empty((0, len(_COUNTS)), np.int64), *(x[0] for x in found)])
        score = trees.score(np.concatenate([np.empty((0, len(FEATURES))), *(x[1] for x in found)]))
        failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
        columns = [*(pa.array(x.astype(np.int64)) for x in counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= cutoff))]
        return pa.StructArray.from_arrays(columns, [*_COUNTS, "base_failed", "score", "kept"])

    return judge(text)


def quality_report(docs: DataFrame, trees: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts, score and whether it is kept."""
    return docs.select(F.col(id_col).alias("doc_id"), judge_quality(F.col(text_col), trees).alias("_q")).select("doc_id", "_q.*")


def keep_good(docs: DataFrame, trees: BoostedTrees, text_col: str = "text") -> DataFrame:
    """The documents that the rules keep, all columns unchanged."""
    return docs.where(judge_quality(F.col(text_col), trees)["kept"])
