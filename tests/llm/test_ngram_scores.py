"""N-gram scores against a model of Python dictionaries that scores word by word."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailscope.llm import ngram_scores


def brute_force(rows, order, strength):
    texts = {i: [*re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None] for i, t, _ in rows}
    grams = Counter(tuple(texts[i][j : j + k]) for i, _, train in rows if train for k in range(1, order + 1) for j in range(len(texts[i]) - k + 1))
    tokens = sum(n for g, n in grams.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in grams)

    def chance(context, word):
        if not context:
            return (grams[word,] + 1) / (tokens + distinct + 1)
        if not grams[context]:
            return chance(context[1:], word)
        return (grams[*context, word] + strength * chance(context[1:], word)) / (grams[context] + strength)

    out = {}
    for i, _, train in rows:
        words = texts[i]
        base = sum(math.log10(chance((), w)) for w in words)
        score = sum(math.log10(chance(tuple(words[max(0, j - order + 1) : j]), w)) for j, w in enumerate(words))
        out[i] = (bool(train), len(words), sum(grams[w,] > 0 for w in words), tokens, base, score)
    assert all(abs(sum(chance((v,), w[0]) for w in grams if len(w) == 1) + chance((v,), "unknown") - 1) < 1e-9 for v, *rest in grams if order > 1 and not rest and v)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(spark, monkeypatch, order):
    # Made-up texts: null, empty and blank ones, words of held-out texts only, a text of several stretches.
    draw = random.Random(order)
    vocabulary = ["the", "The", "cat", "sat", "é", "mat", "on", "x" * 400]
    texts = [None, "", " \n", "cat", "unheard words only", *(" ".join(draw.choices(vocabulary, k=draw.randint(1, 80))) for _ in range(60))]
    texts += ["the cat sat " * 500 + "unheard cat", "the cat\tsat " * 300]
    rows = [(i, t, None if i % 7 == 3 else i % 3 != 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, learn boolean, block int").repartition(3)
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 3000)
    found = {r[0]: tuple(r[1:]) for r in ngram_scores.score_documents(docs, F.col("learn"), order, 2.5).collect()}
    want = brute_force(rows, order, 2.5)
    assert found.keys() == want.keys()
    for i, values in want.items():
        assert found[i][:4] == values[:4]
        assert found[i][4:] == pytest.approx(values[4:], rel=1e-9)


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, None)], "doc_id long, text string")
    found = ngram_scores.score_documents(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in found) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert ngram_scores.score_documents(docs.limit(0), F.lit(True)).count() == 0
