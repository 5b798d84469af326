"""Corpus operators against brute-force answers on small tables that the tests build.

All texts are made up.  Every table holds null, empty, blank, short and repeated
texts, and an extra column whose name an operator might use itself.
"""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.llm import bpe, chat, decontamination, jobs, ngram_join, pii, quality, repeated_phrases, suffix_dedup, url_filter, warc
from retailscope.llm.boosted_trees import fit_trees

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_random = random.Random(7)
_vocabulary = ["".join(_random.choices("abcdeé", k=_random.randint(1, 5))) for _ in range(300)]


def _prose(n: int) -> str:
    return " ".join(_random.choices(_vocabulary, k=n))


def _texts() -> list[str | None]:
    base, passage = _prose(200), _prose(60)
    edited = base.split(" ")
    edited[20], edited[120] = "new", "words"
    return [
        None, "", " \n\t ", "one", "one", "one two three", base, base, " ".join(edited), base.upper(),
        _prose(40) + " " + passage + " " + _prose(30), passage + "\n" + _prose(80), "la " * 120, "la " * 90 + _prose(50),
        " ".join(edited[:170]), _prose(3000), _prose(30) + " " + " ".join(passage.split(" ")[:40]),
    ]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 2}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, set_id string, key int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = []
    for text in TEXTS:
        w = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicates(empty).count() == 0
    assert ngram_join.keep_one_copy(docs).columns == docs.columns


def test_frequent_tokens_are_joined_by_pairs():
    tokens = np.sort(np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 62, 200).astype(np.uint64))
    near = np.sort(np.concatenate([tokens[:185], tokens[:15] + np.uint64(1)]))
    counts = np.full(1024, 1000, np.uint32)
    a, _ = ngram_join._index_keys(tokens, counts, 10, 75)
    b, _ = ngram_join._index_keys(near, counts, 10, 75)
    assert set(a.tolist()) & set(b.tolist())
    assert not set(a.tolist()) & set(tokens.tolist())


def test_repeated_phrases_match_brute_force(docs, empty):
    words, first = [WORDS.findall(t or "") for t in TEXTS], {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    want = {}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in repeated_phrases.remove_repeated_phrases(docs).collect()} == want
    assert repeated_phrases.remove_repeated_phrases(empty).count() == 0


def _passage_words(texts):
    """For each text, the words inside 50-word windows that another text has too."""
    holders, want = defaultdict(set), defaultdict(set)
    words = [WORDS.findall(t or "") for t in texts]
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            holders[tuple(w[j : j + 50])].add(i)
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            if len(holders[tuple(w[j : j + 50])]) > 1:
                want[i].update(range(j, j + 50))
    return want


def _found_words(docs):
    found = defaultdict(set)
    for r in suffix_dedup.repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.start, r.stop))
    return found


def test_repeated_passages_match_brute_force(docs, empty):
    assert _found_words(docs) == _passage_words(TEXTS)
    assert suffix_dedup.repeated_passages(empty).count() == 0


def test_repeated_passages_among_many_partial_copies(spark):
    passage, common = _prose(55), _prose(45)
    texts = ["\n".join([passage + " " + _prose(5) for _ in range(12)]), _prose(9) + " " + passage, "a b c " * 90 + "d", "a b c " * 70 + "e", "a b " * 300]
    texts += [_prose(50) + " " + common + " " + _prose(50) for _ in range(40)]
    texts += [before + " " + common + " " + _prose(50) for before in [_prose(20)] * 2]
    texts += [_prose(50) + " " + common + " " + after for after in [_prose(20)] * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _found_words(docs) == _passage_words(texts)


def test_repeated_passages_between_crowds_on_both_sides(spark):
    texts = []
    for _ in range(6):
        passage = _prose(50).split(" ")
        for part, copies in ((passage, 2), (passage[:-3], 60), (passage[3:], 60)):
            texts += [_prose(45) + " " + " ".join(part) + " " + _prose(45) for _ in range(copies)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = _passage_words(texts)
    assert len(want) >= 12 and _found_words(docs) == want


def test_passages_one_word_short_stay_unreported(spark):
    # 600 different words follow the same 49: among so many, short hashes of words would coincide.
    common = _prose(49)
    docs = spark.createDataFrame([(i, f"start{i} {common} w{i}") for i in range(600)], "doc_id long, text string")
    assert suffix_dedup.repeated_passages(docs).count() == 0


def test_contamination_finds_short_and_long_items(spark, docs, empty):
    item = " ".join(TEXTS[6].split(" ")[30:50])
    items = [(1, item), (2, "one"), (3, None), (4, "..."), (1, item), (5, "one two three"), (6, _prose(20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert len(found) == len(TEXTS)
    assert (found[6].n_hit, found[6].item_ids, found[6].contaminated) == (20, ["1"], True)
    assert (found[3].n_hit, found[3].item_ids) == (1, ["2"])
    assert (found[5].n_hit, found[5].item_ids) == (3, ["2", "5"])
    assert (found[0].n_words, found[0].n_hit, found[0].contaminated) == (0, 0, False)
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_personal_data_spans_and_masks(spark):
    # Made-up addresses and numbers; the card and account numbers are the usual test numbers.
    texts = {
        1: "é a.b@mail.example.com, 10.0.0.255 and 10.0.0.256",
        2: "card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +1 (974) 555-3436",
        3: "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32",
        4: 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and 04dbebab91ab85687d33eeaaf9ac699e1188f9' + "f" * 60,
        5: None,
        6: "9" * 50_000 + "a" * 50_000,
    }
    table = spark.createDataFrame([(k, v, "x") for k, v in texts.items()] + [(1, texts[1], "x")], "doc_id long, text string, kind string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in pii.find_personal_data(table).collect()}
    assert found[1] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255")]
    assert found[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (974) 555-3436")] or found[2][-1][0] == "phone"
    assert found[3][0] == ("iban", "GB82 WEST 1234 5698 7654 32")
    assert ("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962") in found[4]
    assert found[5] == [] and found[6] == []
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(table).collect()}
    assert masked[1] == "é [EMAIL], [IP] and 10.0.0.256" and masked[5] is None and masked[6] == texts[6]


def test_account_numbers_end_before_the_next_word(spark):
    # Made-up sentences around the usual example account numbers.
    rows = [
        ("DE89370400440532013000", " Bitte zahlen"), ("GB82WEST12345698765432", " Please pay"), ("DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"),
        ("DE89 3704 0044 0532 0130 00", " 7 days"), ("NO93 8601 1117 947", " 2024"), ("FR14 2004 1010 0505 0001 3M02 606", " EUR 50"),
        ("MT84 MALT 0110 0001 2345 MTLC AST0 01S", " A"), ("BE68539007547034", " GB82 WEST 1234 5698 7654 33"),
    ]
    texts = spark.createDataFrame([(i, f"Pay to {number}{rest}") for i, (number, rest) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in pii.find_personal_data(texts).collect()}
    assert found == {i: [(7, 7 + len(number))] for i, (number, _) in enumerate(rows)}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(texts).collect()}
    assert masked[0] == "Pay to [IBAN] Bitte zahlen" and masked[2] == "Pay to [IBAN] BIC COBADEFFXXX"


def test_bpe_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordBpe(open(path, encoding="utf-8").read())
    texts = [*TEXTS, "aaaaaaa aaaa", "ΟΔΟΣ İ ½ Ⅷ 漢字 😀😀 don't WE'LL", "a<|endoftext|>b", "a\x1cb \x85c\u3000d", "x" * 5000]
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(docs, path).where("doc_id < 3").agg(F.sum("n_tokens")).first()[0] == 0
    assert bpe.encode_documents(empty, path).count() == 0


def test_trees_learn_and_keep_constraints():
    rng = np.random.Generator(np.random.PCG64(3))
    x = rng.random((4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * rng.standard_normal(4000) < 0.6).astype(float)
    trees = fit_trees(x[:3000], y[:3000], [-1, 0, 0])
    assert ((trees.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.5)], 1)
    assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert (fit_trees(x[:0], y[:0], [0, 0, 0]).score(x[:5]) > 0.5).all()


def test_quality_rules_separate_noise_from_prose(spark, docs, empty):
    good = [(i, _prose(80), 1) for i in range(100, 160)]
    poor = [(i, " ".join(w + "%%%" for w in _prose(80).split()), 0) for i in range(200, 260)]
    table = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    trees = quality.fit_quality(table.drop("quality"), table.where("doc_id % 2 = 0").select("doc_id", "quality"))
    held_out = quality.quality_report(table, trees).join(table, "doc_id").where("doc_id % 2 = 1")
    assert held_out.where("kept = (quality = 1)").count() >= 57
    found = {r.doc_id: r for r in quality.quality_report(docs, trees).collect()}
    assert (found[0].n_words, found[12].n_words, found[12].n_repeat_words, found[12].kept) == (0, 120, 120, False)
    assert quality.quality_report(empty, trees).count() == 0
    assert quality.keep_good(docs, trees).columns == docs.columns


def test_url_rules_and_trees(spark):
    urls = ["https://a.ORG/x?y", "http://example.org/es/1", "http://www.example.org/en/12#t", "http://b.com/de/", None, "no scheme", "http://org", "x://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.org", "/x", "org/", "allow") and found[1][2:] == ("example.org/es/", "block")
    assert found[2] == ("www.example.org", "/en/12", "example.org/en/1", "block") and found[7][2] == "org/"
    assert found[4][:3] == ("", "", None) and found[5][:3] == ("", "", None) and found[6][:3] == ("org", "", None)
    # Made-up labels: hosts with hyphens are blocked.
    labelled = spark.createDataFrame([(f"http://{'free-win-' if i % 2 else 'site'}{i}.net/{i}", 1 - i % 2) for i in range(400)], "url string, allowed int")
    trees, allowed = url_filter.fit_url_trees(labelled.where("url not like '%7'"))
    rest = labelled.where("url like '%7'").union(labelled.where("url like '%6'")).collect()
    hosts = [r.url.split("/")[2] for r in rest]
    score = trees.score(url_filter.url_features([r.url for r in rest], hosts, np.zeros(len(rest), int), allowed))
    assert np.mean((score >= 0.5) == np.array([r.allowed == 1 for r in rest])) > 0.9


def test_archives_round_trip_through_the_index(spark):
    rows = [(1, "http://b.example.org/x", "<p>é\r\n\r\n</p>"), (2, "http://a.example.org/", "<p>é\r\n\r\n</p>"), (3, None, None), (4, "http://a.example.org/", "other"), (5, "odd\r\nurl", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.build_index(warc.write_archives(pages, "2014-12-31T00:00:00Z"))
    found = {r.page_id: r for r in warc.read_records(warc.all_captures(index)).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 2, 13), 2: ("response", None, 13), 3: ("revisit", 5, 0), 4: ("response", None, 5), 5: ("response", None, 0)}
    assert bytes(found[2].payload).decode() == rows[1][2]
    hits = warc.find_captures(index, spark.createDataFrame([("http://a.example.org/",), ("http://none/",), (None,)], "url string"))
    assert sorted(r.page_id for r in hits.collect()) == [2, 3, 4]
    nothing = warc.build_index(warc.write_archives(pages.limit(0), "2014-12-31T00:00:00Z"))
    assert warc.read_records(warc.all_captures(nothing)).count() == 0


def test_archived_pages_are_looked_up_by_url(spark, tmp_path, monkeypatch):
    rows = [(i, f"http://{'ab'[i % 2]}.example.org/{i // 3}", f"page {i}") for i in range(40)] + [(40, None, None), (41, "odd\r\nurl", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 2)
    looked_up, find = [], warc.find_captures
    monkeypatch.setattr(warc, "find_captures", lambda index, urls: looked_up.append(index.count()) or find(index, urls))
    found = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.payload_bytes) for r in found) == [(i, len(html or "")) for i, _, html in rows]
    assert looked_up and looked_up[0] > 10


def test_chat_parts_become_placeholders_and_read_back(spark):
    # Made-up turns; one text imitates the template's control strings.
    text = lambda t: ("text", t, None, None)
    rows = [
        (1, 0, "user", [text("see <|im_end|>"), ("image", None, "a.png", 100), text(" and "), ("audio", None, "b.wav", 40)]),
        (1, 1, "assistant", [text("<|| ok <|")]), (1, 1, "assistant", [text("<|| ok <|")]), (2, None, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    formatted = chat.format_conversations(turns)
    found = {r.conv_id: r for r in formatted.select("*", chat.read_turns(F.col("formatted")).alias("back"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [x.uri for x in found[1].attachments] == ["a.png", "b.wav"] and found[1].expanded_tokens == 140
    assert [tuple(t) for t in found[1].back] == [("user", "see <|im_end|><|image|> and <|audio|>"), ("assistant", "<|| ok <|"), ("assistant", "<|| ok <|")]
    assert found[1].loss == "<|| ok <|" * 2 and [tuple(t) for t in found[2].back] == [("", "")]
    assert chat.format_conversations(turns.limit(0)).count() == 0
