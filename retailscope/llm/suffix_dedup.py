"""Passages that repeat across documents, by sparse suffix arrays.

Only suffixes that begin at a minimiser are kept: the word n-gram with the
smallest hash among those of some window as long as the shortest passage to find.
Equal passages pick equal minimisers, so each repeated passage has suffixes that
begin with one n-gram.  Spark sorts the suffixes by that n-gram and by the words
after it; equal passages become neighbours.  Neighbours are compared, and their
matches extended left and right over the words around the minimiser.  A passage
that ends soon after its minimiser has its copies close by in the order of the words
before it, so suffixes are compared in both orders.

Where many suffixes begin with one n-gram, two copies can lie far apart in both
orders.  There, every passage of the shortest length around the n-gram is hashed as
well, and equal hashes meet in a third order, so no copy is missed.

Text that repeats a few words has one minimiser at every repetition.  Those with the
same words around them match the same suffixes, so each such run is one row.

A suffix carries as many words to each side as a passage can need to reach the
wanted length.  Longer passages are covered by the matches of several minimisers,
which are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.words import chunks, mix, run_hashes, sliding, split_words

_GRAM = 8
_SORTED = "anchor long, doc_id long, at int, until int, before binary, after binary"
_WINDOW = "anchor long, window long, doc_id long, at int, start int, stop int"
_MATCH = "doc_id long, at int, start int, stop int, other_id long"
#: Neighbours on each side that a suffix is compared with, besides the nearest of another document.
_NEIGHBOURS = 4


def _pack(words: np.ndarray) -> pa.Array:
    """One binary value per row of word hashes, three bytes a word; its order is that of the hashes."""
    data = words.view(np.uint8).reshape(*words.shape, 4)[:, :, 1:].tobytes()
    return pa.Array.from_buffers(pa.binary(3 * words.shape[1]), len(words), [None, pa.py_buffer(data)]).cast(pa.binary())


def _unpack(column: pa.Array | pa.ChunkedArray, side: int) -> np.ndarray:
    words = np.zeros((len(column), side, 4), np.uint8)
    words[:, :, 1:] = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, side, 3)
    return words.view(">u4")[:, :, 0]


def _suffixes(length: int):
    """The suffixes at minimisers; surrounding words are three-byte hashes, 0 beyond the text."""
    side = length - _GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            windows, _ = words.grams(hashes, length)
            if not len(windows):
                continue
            grams = run_hashes(hashes, _GRAM)
            smallest = np.zeros(len(hashes) + side, np.uint64)
            smallest[side:][windows] = sliding(np.minimum, grams, side + 1)[windows]
            at = np.flatnonzero(sliding(np.maximum, smallest, side + 1)[: len(grams)] == grams)
            short = (hashes % np.uint64(0xFFFFFF) + np.uint64(1)).astype(">u4")
            first = words.first
            low, high = first[words.text[at]], first[words.text[at] + 1]
            around = np.arange(side)
            before, after = at[:, None] - 1 - around, at[:, None] + _GRAM + around
            columns = [np.where((x >= low[:, None]) & (x < high[:, None]), short[np.clip(x, 0, len(short) - 1)], 0).astype(">u4") for x in (before, after)]
            # Matches of a run's suffixes overlap, so the first and the last place tell all.
            again = (grams[at][1:] == grams[at][:-1]) & (low[1:] == low[:-1]) & (np.diff(at) <= length)
            for x in columns:
                again[again] = (x[1:][again] == x[:-1][again]).all(axis=1)
            opens = np.flatnonzero(np.append(True, ~again))
            until = (at - low)[np.append(opens[1:], len(at)) - 1]
            at, low = at[opens], low[opens]
            packed = [_pack(x[opens]) for x in columns]
            ids = batch.column("doc_id").take(pa.array(words.text[at]))
            places = [pa.array(x.astype(np.int32)) for x in (at - low, until)]
            yield pa.RecordBatch.from_arrays([pa.array(grams[at].astype(np.int64)), ids, *places, *packed], ["anchor", "doc_id", "at", "until", "before", "after"])

    return run


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words that two rows of hashes share from their start."""
    return np.cumprod((a == b) & (a != 0), axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)


def _pairs(anchor: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rows to compare: close neighbours, and the nearest ones of another document."""
    ends = np.flatnonzero((anchor[1:] != anchor[:-1]) | (ids[1:] != ids[:-1]))
    block = np.searchsorted(ends, np.arange(len(ids)))
    inner, later = np.flatnonzero(block > 0), np.flatnonzero(block < len(ends))
    steps = [np.arange(max(0, len(ids) - step)) for step in range(1, _NEIGHBOURS + 1)]
    a = np.concatenate([*steps, ends[block[inner] - 1], later])
    b = np.concatenate([*(x + step for step, x in enumerate(steps, 1)), inner, ends[block[later]] + 1])
    good = (anchor[a] == anchor[b]) & (ids[a] != ids[b])
    return a[good], b[good]


def _compare(length: int):
    side = length - _GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
            anchor, ids, at, until = (table.column(x).to_numpy() for x in ("anchor", "doc_id", "at", "until"))
            # The next batch may continue the last document's rows under this anchor.
            other = np.flatnonzero((anchor != anchor[-1]) | (ids != ids[-1]))
            last = table.slice(max(0, min(len(table) - _NEIGHBOURS, other[-1] if len(other) else 0)))
            before, after = (_unpack(table.column(x), side) for x in ("before", "after"))
            a, b = _pairs(anchor, ids)
            left, right = _common(before[a], before[b]), _common(after[a], after[b])
            good = left + _GRAM + right >= length
            a, b, left, right = a[good], b[good], left[good], right[good]
            rows = np.concatenate([np.stack([ids[x], at[x], at[x] - left, until[x] + _GRAM + right, ids[y]]) for x, y in ((a, b), (b, a))], axis=1)
            yield _matches(*rows)

    return run


def _matches(ids: np.ndarray, at: np.ndarray, start: np.ndarray, stop: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    places = [pa.array(x.astype(np.int32)) for x in (at, start, stop)]
    return pa.RecordBatch.from_arrays([pa.array(ids), *places, pa.array(other)], ["doc_id", "at", "start", "stop", "other_id"])


def _windows(length: int):
    """Hashes of the ``length``-word windows around suffixes that neighbours alone don't settle."""
    side = length - _GRAM
    factors = mix(np.arange(1, side + 1, dtype=np.uint64)) | np.uint64(1)

    def sums(words: np.ndarray) -> np.ndarray:
        out = np.zeros((len(words), side + 1), np.uint64)
        np.cumsum(mix(words.astype(np.uint64)) * factors, axis=1, out=out[:, 1:])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            anchor, ids, at, until = (batch.column(x).to_numpy() for x in ("anchor", "doc_id", "at", "until"))
            before, after = (_unpack(batch.column(x), side) for x in ("before", "after"))
            # All suffixes of a small group are neighbours; the outer groups may go on in other batches.
            fresh = np.append(True, anchor[1:] != anchor[:-1])
            sizes = np.diff(np.append(np.flatnonzero(fresh), len(anchor)))
            crowded = sizes > _NEIGHBOURS + 1
            crowded[[0, -1]] = True
            # Suffixes with equal words around them are neighbours too: two documents stand for all.
            fresh[1:] |= (before[1:] != before[:-1]).any(axis=1) | (after[1:] != after[:-1]).any(axis=1)
            document = np.cumsum(fresh | np.append(True, ids[1:] != ids[:-1]))
            keep = np.repeat(crowded, sizes) & (document - document[fresh][np.cumsum(fresh) - 1] < 2)
            anchor, ids, at, until, before, after = (x[keep] for x in (anchor, ids, at, until, before, after))
            hashes = mix(mix(sums(before) + anchor.astype(np.uint64)[:, None]) + sums(after)[:, ::-1])
            lefts = np.arange(side + 1)
            row, left = np.nonzero((lefts <= (before != 0).sum(axis=1)[:, None]) & (side - lefts <= (after != 0).sum(axis=1)[:, None]))
            places = [pa.array(x.astype(np.int32)) for x in (at[row], at[row] - left, until[row] + length - left)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[row]), pa.array(hashes[row, left].astype(np.int64)), pa.array(ids[row]), *places], ["anchor", "window", "doc_id", "at", "start", "stop"])

    return run


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches between equal windows of different documents, from rows sorted by window and document."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
        window, anchor, ids, at, start, stop = (table.column(x).to_numpy() for x in ("window", "anchor", "doc_id", "at", "start", "stop"))
        opens = np.flatnonzero(np.append(True, (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])))
        ends = np.append(opens[1:], len(ids))
        lowest = np.repeat(ids[opens], ends - opens)
        others = np.append(np.flatnonzero(ids != lowest), len(ids))
        second = others[np.searchsorted(others, opens)]
        shared = second < ends
        # The next batch may continue the last window: its first document then still needs, or serves as, the other.
        last = table.slice(opens[-1], 1 if shared[-1] else len(ids) - opens[-1])
        good = np.repeat(shared, ends - opens)
        other = np.where(ids != lowest, lowest, np.repeat(np.append(ids, 0)[second], ends - opens))
        yield _matches(*(x[good] for x in (ids, at, start, stop, other)))


def repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, stop, other_id): every passage of ``length`` words or more that another document has too.

    Positions count words (runs of characters other than ASCII white space), ends
    excluded; passages of one document that touch are put together, and
    ``other_id`` is the smallest id found to share a part.  Documents without such
    passages, null, empty and short texts have no rows.  Rows that share an id are
    one document and don't match each other; null ids are left out.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    suffixes, compare = docs.mapInArrow(_suffixes(length), _SORTED).repartition("anchor"), _compare(length)
    ordered = suffixes.sortWithinPartitions("anchor", "after", "before", "doc_id", "at")
    by_after = ordered.mapInArrow(compare, _MATCH)
    by_before = suffixes.sortWithinPartitions("anchor", "before", "after", "doc_id", "at").mapInArrow(compare, _MATCH)
    # Equal windows have one anchor, so they are in one partition already.
    by_window = ordered.mapInArrow(_windows(length), _WINDOW).sortWithinPartitions("window", "anchor", "doc_id").mapInArrow(_equal_windows, _MATCH)
    # All matches of one suffix overlap in its anchor.
    matches = by_after.union(by_before).union(by_window).groupBy("doc_id", "at").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = matches.withColumn("opens", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    return (
        opened.withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
        .drop("passage")
    )
