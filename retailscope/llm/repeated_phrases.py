"""Words to remove because an earlier document has the same phrase.

A phrase is a window of consecutive words.  Windows are dealt out by their
minimiser, the word n-gram in them with the smallest hash, so that equal windows
of all documents meet in one task and the windows around one minimiser travel as
one row.  There they arrive sorted by document: the first document to bring a
window keeps it, later ones lose its words.  Tasks hold the distinct windows of
one minimiser at a time, never all its copies.

Each recurring phrase is confirmed and located in one step.  An automaton over all
recurring phrases would grow with the corpus, and every part of it would have to
read every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.words import chunks, mix, run_hashes, sliding, split_words

_GRAM = 4
_HASH_BYTES = 6
_ROW = "anchor long, doc_id long, start int, windows binary"
_LATER = "doc_id long, start int, later binary"


def _windows(length: int):
    """Rows of neighbouring windows with one minimiser; window hashes keep six bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            at, grams = words.grams(hashes, length)
            if not len(at):
                continue
            anchor = sliding(np.minimum, run_hashes(hashes, _GRAM), length - _GRAM + 1)[at]
            opens = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)]))
            data = np.ascontiguousarray(grams.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
            offsets = np.append(opens, len(at)).astype(np.int32) * _HASH_BYTES
            packed = pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])
            text = words.text[at[opens]]
            start = (at[opens] - words.first[text]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[opens].astype(np.int64)), batch.column("doc_id").take(pa.array(text)), pa.array(start), packed], ["anchor", "doc_id", "start", "windows"])

    return run


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row, which of its windows an earlier document has; rows come sorted by anchor and document."""
    held_anchor, held, held_docs = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        anchor, ids = np.asarray(batch.column("anchor")), np.asarray(batch.column("doc_id"))
        data = b"".join(batch.column("windows").to_pylist())
        size = np.asarray(pa.compute.binary_length(batch.column("windows"))) // _HASH_BYTES
        full = np.zeros((len(data) // _HASH_BYTES, 8), np.uint8)
        full[:, :_HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _HASH_BYTES)
        row = np.repeat(np.arange(len(size)), size)
        windows = mix(full.view(np.uint64).ravel() ^ mix(anchor.astype(np.uint64))[row])
        if anchor[0] != held_anchor:
            held, held_docs = held[:0], held_docs[:0]
        known, docs = np.concatenate([held, windows]), np.concatenate([held_docs, ids[row]])
        distinct, first, which = np.unique(known, return_index=True, return_inverse=True)
        later = (docs > docs[first][which])[len(held) :]
        end = anchor[-1]
        tail = np.concatenate([np.full(len(held), anchor[0] == end), (anchor == end)[row]])
        keep = first[tail[first]]
        held_anchor, held, held_docs = end, known[keep], docs[keep]
        ends = np.cumsum(size)
        some = np.flatnonzero(np.add.reduceat(later, ends - size))
        flags = later.astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), batch.column("start").take(pa.array(some)), pa.array([flags[a:b] for a, b in zip((ends - size)[some], ends[some])], pa.binary())],
            ["doc_id", "start", "later"],
        )


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "marks"))):
                words = (text or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int32)
                for mark in marks or ():
                    at = mark["start"] + np.flatnonzero(np.frombuffer(mark["later"], np.uint8))
                    at = at[at + length <= len(words)]
                    gone[at] += 1
                    gone[at + length] -= 1
                kept = np.cumsum(gone)[:-1] == 0
                rows.append((doc_id, len(words), int(len(words) - kept.sum()), b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept"]) if rows else pa.RecordBatch.from_pylist([], pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return run


def remove_repeated_phrases(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every document.

    Words are runs of characters other than ASCII white space.  A word goes when it
    lies in a window of ``length`` words that a document with a smaller id has too;
    windows are judged on the input.  ``kept`` joins the other words by one space.
    Null counts as empty.  Rows that share an id lose the places found in
    any of their texts; null ids remove and lose nothing.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    windows = docs.where("doc_id is not null").mapInArrow(_windows(length), _ROW).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    marks = windows.mapInArrow(_later, _LATER).groupBy("doc_id").agg(F.collect_list(F.struct("start", "later")).alias("marks"))
    return docs.join(marks, "doc_id", "left").select("doc_id", "text", "marks").mapInArrow(_remove(length), "doc_id long, n_words long, n_removed long, kept string")
