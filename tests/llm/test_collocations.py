"""Phrase collocations against a brute-force count of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from retailscope.llm import collocations


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows, min_count, top):
    words, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for size in range(1, 6):
                found[lang].update(zip(*[w[i:] for i in range(size)]))
    out = set()
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inner = {q for p, a in candidates.items() for q in (p[1:], p[:-1]) if len(q) > 1 and candidates[q] == a}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                cuts = [(counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
                l, r = min(cuts, key=lambda x: 1000 * a * words[lang] // (x[0] * x[1]))
                scored.append((-(1000 * a * words[lang] // (l * r)), -a, " ".join(p).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("prefix_size", [collocations.PREFIX_SIZE, 20])
def test_collocations_match_brute_force(spark, monkeypatch, prefix_size):
    monkeypatch.setattr(collocations, "PREFIX_SIZE", prefix_size)  # small: most pairs are split by the next word
    # Made-up texts with odd rows: null and empty texts, repeated words, pieces without words.
    draw = random.Random(3)
    vocabulary = ["Über", "ÜBER", "big", "Apple", "apple", "é", "a b", "x" * 300]
    rows = [(None, None), ("en", ""), ("en", " .;\n!"), ("und", "la la la la la la la"), (None, "la la. la la"), ("", "one two one two one two")]
    for lang in ("en", "de", None):
        for _ in range(40):
            rows.append((lang, "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(draw.randint(0, 60)))))
            rows.append((lang, "the quick brown fox jumps over " + draw.choice(vocabulary)))
    docs = spark.createDataFrame([(i, *r, i) for i, r in enumerate(rows)], "word_id long, lang string, text string, n int").repartition(4)
    found = collocations.collocations(docs, min_count=5, top=60).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 5, 60) and len(found) > 100
    assert collocations.collocations(docs.where("n < 0")).count() == 0
    assert collocations.collocations(docs.where("n < 3")).count() == 0


def test_a_trie_bursts_and_gives_whole_subtrees():
    draw = np.random.Generator(np.random.PCG64(2))
    rows = draw.integers(1, 7, (3000, collocations.LONGEST)).astype(np.uint64)
    rows[::3, 3:] = 0
    want = Counter(tuple(r[:k].tolist()) for r in rows for k in range(2, 6) if r[k - 1])
    trie, got = collocations.BurstTrie(burst=5), Counter()

    def collect(run):
        for phrase, n in zip(run["phrase"].to_pylist(), run["n"].to_pylist()):
            got[tuple(np.frombuffer(phrase, ">u8").tolist())] += n

    for i, r in enumerate(rows):
        trie.add(r.astype(">u8").tobytes(), 1)
        if i % 1000 == 999:
            collect(collocations.phrase_totals(*trie.take(trie.largest(10))))
    collect(collocations.phrase_totals(*trie.take(list(trie.sizes))))
    assert got == want and not trie.root
