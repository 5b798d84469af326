"""Reports over stored tables equal brute-force answers, digests included."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retailscope.llm import jobs

_draw = random.Random(11)


def _words(n: int, kinds: int = 400) -> str:
    return " ".join(f"{_draw.choice('AbÉ')}{_draw.randrange(kinds)}" for _ in range(n))


# Made-up benchmark items and texts that quote them wholly, in part or with other signs between the words.
ITEMS = [_words(30), _words(13), "Two words", _words(40), "", None, "--", _words(13)]
TEXTS = [None, "", "  \n\n ", "#$ |x", _words(200), _words(30) + " " + ITEMS[0], ITEMS[1].replace(" ", ", ").lower(), _words(900) + " " + ITEMS[1],
         "a two WORDS b", ITEMS[3][: len(ITEMS[3]) // 2], ITEMS[3] + "\n" + ITEMS[3], "same line\n" * 9 + " same line\n#", _words(60, 2), _words(500, 3) + " <&>"]

# Made-up signs and numbers that look like personal data, whole, broken or run together.
BITS = ["ann@mail.org", "@", "b.c@d", "10.0.0.255", "1.2.3.456", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234567", "+1", " ", ".", "7", "é", "\n", "-", "x"]
TEXTS += ["".join(_draw.choices(BITS, k=12)) for _ in range(300)]
PAGES = [(n, f"http://site{n % 7}.org/{n % 11}", _draw.choice([None, "", "<p>é</p>", "<b>x</b>", f"page {n}"])) for n in range(60)]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    ids = list(range(len(TEXTS)))
    pq.write_table(pa.table({"doc_id": ids, "text": TEXTS}), folder / "documents.parquet")
    pq.write_table(pa.table({"item_id": [f"i{n}" for n in range(len(ITEMS))], "text": ITEMS}), folder / "benchmark.parquet")
    pq.write_table(pa.table({"doc_id": ids, "quality": [n % 2 for n in ids], "toxic": [0] * len(ids)}), folder / "labels.parquet")
    pq.write_table(pa.table(dict(zip(["page_id", "url", "html"], map(list, zip(*PAGES))))), folder / "pages.parquet")
    return str(folder)


def test_contamination_report(spark, root):
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    want = {}
    for i, text in enumerate(TEXTS):
        words, hit, items = split(text), set(), set()
        for n, item in enumerate(map(split, ITEMS)):
            size = min(13, len(item))
            windows = {tuple(item[j : j + size]) for j in range(len(item) - size + 1)} if item else set()
            for j in range(len(words) - size + 1):
                if tuple(words[j : j + size]) in windows:
                    hit.update(range(j, j + size))
                    items.add(f"i{n}")
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[i] = (len(words), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(words))
    assert {r[0]: tuple(r[1:]) for r in jobs.benchmark_contamination(spark, root).collect()} == want
    assert {x[-1] for x in want.values()} == {True, False}


def test_quality_report(spark, root):
    want = {}
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = {}
        for j in range(len(words) - 7):
            places.setdefault(tuple(words[j : j + 8]), []).append(j)
        repeated = {k for x in places.values() if len(x) > 1 for j in x for k in range(j, j + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    found = jobs.document_quality(spark, root).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found} == want
    assert not any(r.kept for r in found if r.base_failed)


def _luhn(digits: str) -> bool:
    doubled = [int(x) * (1 + n % 2) for n, x in enumerate(reversed(digits))]
    return sum(x // 10 + x % 10 for x in doubled) % 10 == 0


def test_personal_data_report(spark, root):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    want = {}
    for i, text in enumerate(TEXTS):
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, good)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if good(m)]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        want[i] = (*(sum(x[2] == kind for x in spans) for kind in kinds), hashlib.sha256(listed.encode()).hexdigest())
    found = jobs.personal_data_spans(spark, root).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found} == want


def test_archive_report(spark, root):
    holder = {html or "": n for n, _, html in PAGES}
    want = {}
    for n, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = holder[html or ""]
        want[n] = (len(payload), digest, *(("response", None) if first == n else ("revisit", first)))
    assert {r[0]: tuple(r[1:]) for r in jobs.archived_pages(spark, root).collect()} == want


def test_url_report(spark, tmp_path):
    hosts = ["example.org", "EN.Example.org", "badexample.org", "shop.com", "com", "a.net", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/es/x", "/en/1?q=/es/", "/en/2", "/fr/", "/de/a#b", "?/fr/", "#x"]] + [None, "", "no-scheme.org/es/", "a://b.com://c/fr/"]
    pq.write_table(pa.table({"page_id": list(range(len(urls))), "url": urls, "html": [""] * len(urls)}), tmp_path / "pages.parquet")
    want = {}
    for n, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host) :])[0], host.lower()
        fitting = [(len(rule), rule, verdict) for rule, verdict in jobs.SITE_RULES
                   if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        want[n] = (host, path, *(max(fitting)[1:] if fitting else (None, None)))
    found = jobs.page_url_verdicts(spark, str(tmp_path)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found} == want
    assert {r.verdict for r in found} <= {"allow", "block"}
