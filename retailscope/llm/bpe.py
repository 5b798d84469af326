"""Byte-pair encoding and decoding with a word-based vocabulary file.

Every distinct word of a batch is split and encoded once, all of them together.  Their
symbols lie in one array, and an index maps each mergeable pair to all positions
where it occurs.  The active merge ranks are applied in ascending order; each
merge changes all its positions at once and moves the pairs it touched to their
new lists.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NONE = np.iinfo(np.int64).max
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_GAPS = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Text bytes whose words are encoded together, and distinct runs between white space that a task remembers.
_BATCH_BYTES = 2_000_000
_REMEMBERED = 150_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _expand(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs ``values[offsets[i]:offsets[i + 1]]`` of all chosen i, one after another."""
    sizes = offsets[chosen + 1] - offsets[chosen]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[chosen] - (ends - sizes), sizes)]


class WordBpe:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file (JSON)."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocab = data["model"]["vocab"]
        end = data["model"]["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = _byte_letters()
        self._first = np.array([vocab[x] for x in letters])
        self._last = np.array([vocab[x + end] for x in letters])
        self._size = len(self.tokens)
        merges = [x.split(" ") if isinstance(x, str) else x for x in data["model"]["merges"]]
        pairs = np.array([vocab[a] * self._size + vocab[b] for a, b in merges])
        self._order = np.argsort(pairs)
        self._pairs = pairs[self._order]
        self._merged = np.array([vocab[a + b] for a, b in merges])
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = defaultdict()
        self._known.default_factory = self._known.__len__
        self._ids, self._offsets = np.empty(0, np.int64), np.zeros(1, np.int64)
        for token, i in self.special.items():
            self._known["\0 " + token]
            self._ids = np.append(self._ids, i)
            self._offsets = np.append(self._offsets, len(self._ids))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._order[at], _NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids begin."""
        if not words:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        raw = [x.encode() for x in words]
        ends = np.cumsum([len(x) for x in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol = self._first[data]
        symbol[ends - 1] = self._last[data[ends - 1]]
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        closes = np.zeros(n + 1, bool)  # the last symbol of a word; also position n, which stands for none
        closes[ends - 1] = closes[n] = True
        alive = np.ones(n + 1, bool)
        rank = np.full(n + 1, _NONE)
        inner = np.flatnonzero(~closes[:n])
        rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])

        occurs: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def file(positions: np.ndarray) -> None:
            positions = positions[rank[positions] != _NONE]
            positions = positions[np.argsort(rank[positions], kind="stable")]
            ranks = rank[positions]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for r, where in zip(ranks[np.concatenate([[0], cuts])].tolist() if len(ranks) else [], np.split(positions, cuts)):
                if r not in occurs:
                    heapq.heappush(active, r)
                occurs[r].append(where)

        file(inner)
        while active:
            r = heapq.heappop(active)
            lists = occurs.pop(r)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            at = at[alive[at] & (rank[at] == r)]
            if len(at) > 1 and (symbol[at[0]] == symbol[after[at[0]]]):
                # A symbol paired with itself: in a run, every second pair is taken, from the left.
                start = np.concatenate([[True], after[at[:-1]] != at[1:]])
                run = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self._merged[r]
            alive[gone] = False
            closes[at] = closes[gone]
            after[at] = after[gone]
            follows = after[at]
            before[follows[follows < n]] = at[follows < n]
            opened = at[~closes[at]]
            rank[at] = _NONE
            rank[opened] = self._ranks(symbol[opened], symbol[after[opened]])
            previous = before[at]
            previous = previous[previous >= 0]
            previous = previous[~closes[previous]]
            rank[previous] = self._ranks(symbol[previous], symbol[after[previous]])
            file(np.unique(np.concatenate([opened, previous])))
        kept = np.concatenate([[0], np.cumsum(alive[:n])])
        return symbol[alive[:n]], kept[np.concatenate([[0], ends])]

    def _pieces(self, text: str) -> Iterator[str]:
        """Runs without white space; special tokens are marked by a leading NUL and a space."""
        if not any(x in text for x in self.special):
            # str.split also cuts at the separators U+001C to U+001F, which are no white space here.
            yield from _GAPS.split(text) if _SEPARATORS.search(text) else text.split()
            return
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                yield "\0 " + part
            else:
                yield from _GAPS.split(part)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that no earlier text held."""
        words = [_WORDS.findall(unicodedata.normalize("NFC", x).replace("Σ", "σ").lower()) for x in pieces]
        distinct = {x: i for i, x in enumerate(dict.fromkeys(y for x in words for y in x))}
        ids, offsets = self.encode_words(list(distinct))
        chosen = np.fromiter((distinct[y] for x in words for y in x), np.int64)
        ends = np.concatenate([[0], np.cumsum([len(x) for x in words])])
        sizes = np.concatenate([[0], np.cumsum((offsets[1:] - offsets[:-1])[chosen])])
        self._offsets = np.concatenate([self._offsets, sizes[ends[1:]] + len(self._ids)])
        self._ids = np.concatenate([self._ids, _expand(ids, offsets, chosen)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of every text; null counts as empty."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        before = len(self._known)
        look_up = self._known.__getitem__
        chosen = [np.fromiter(map(look_up, self._pieces(x or "")), np.int64) for x in texts]
        if len(self._known) > before:
            self._learn(list(self._known)[before:])
        return [_expand(self._ids, self._offsets, x) for x in chosen]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, separated by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, token_ids, decoded) for every document.

    ``vocabulary`` is the path of a tokenizer file on the driver's machine.  Texts are
    normalised, split and encoded as that file defines: NFC, lower case, white
    space dropped, special tokens recognised where a text holds their string.
    Null counts as empty and gives no tokens.
    """
    return _per_document(
        docs,
        vocabulary,
        id_col,
        text_col,
        "doc_id long, n_tokens long, token_ids array<int>, decoded string",
        lambda bpe, ids: (len(ids), ids.astype(np.int32), bpe.decode(ids)),
        [pa.int64(), pa.list_(pa.int32()), pa.string()],
    )


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of what ``encode_documents`` returns."""
    from hashlib import sha256

    return _per_document(
        docs,
        vocabulary,
        id_col,
        text_col,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda bpe, ids: (len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()),
        [pa.int64(), pa.string(), pa.string()],
    )


def _per_document(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, schema: str, describe, types) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            sizes = np.asarray(pa.compute.binary_length(batch.column("text")).fill_null(0), np.int64)
            block = np.cumsum(sizes) // _BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                found = bpe.encode(batch.column("text").slice(a, b - a).to_pylist())
                for start in range(0, len(found), 1000):
                    rows = [describe(bpe, ids) for ids in found[start : start + 1000]]
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a + start, len(rows)), *columns], names)
                # Arrow keeps freed buffers, and the worker process would hold on to them in later stages.
                del found, rows, columns
                pa.default_memory_pool().release_unused()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
