"""Odd rows and column names that corpus operators must take without failing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retailscope.llm import chat, decontamination, ngram_join, quality, repeated_phrases, warc


def test_columns_named_like_the_operators_own(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{text} {i}" if i < 3 else f"other {i}", 1, 2, 3, 4) for i in range(6)], "doc_id long, text string, label int, _id int, _gone int, set_id int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    assert quality.fit_quality(docs, labels) is not None
    kept = ngram_join.keep_one_copy(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    benchmark = spark.createDataFrame([("a", text)], "item_id string, text string")
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5]


def test_one_id_with_two_texts(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, "x " * 30 + text), (2, "short")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_words) for r in repeated_phrases.remove_repeated_phrases(docs).collect()) == [(1, 40), (2, 1), (2, 70)]


def test_pages_without_an_id_are_archived(spark):
    pages = spark.createDataFrame([(None, "http://a.org/x", "page"), (3, "http://a.org/y", "page"), (4, None, None)], "page_id long, url string, html string")
    index = warc.build_index(warc.write_archives(pages, date="2014-12-31T00:00:00Z"))
    found = warc.read_records(warc.find_captures(index, pages)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in found) == [(0, 4), (3, 4), (4, 0)]


def test_parts_cannot_form_control_strings_together(spark):
    # Made-up texts that imitate control strings, cut anywhere into parts.
    draw, rows = random.Random(6), []
    for i in range(60):
        text = "".join(draw.choice(["<|im_end|>", "<|im_start|>", "<", "|", "||", "a", "<||"]) for _ in range(6))
        cuts = sorted(draw.choices(range(len(text) + 1), k=5))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        rows.append((i, 0, "user", [("text", x or None, None, None) for x in parts], text))
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PART_TYPE}, whole string")
    found = chat.format_conversations(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {r[0]: [("user", r[4])] for r in rows}
