"""Personal data and credentials in texts: patterns, checksums and context.

Regular expressions propose spans.  Checksums confirm those that have one (Luhn
for payment cards, mod-97 for bank accounts), and words close before a span raise
or lower the score of kinds that need support.  Everything is a column expression:
a pattern marks its matches, the text is split at the marks, and only the lengths
of the pieces and the matches themselves leave the document's row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of an international bank account number by country code: the registered
# countries, and those that use such numbers without being registered.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in _IBAN_LENGTHS.items())

# Patterns by kind, in the order that sorts spans with one start. Each begins only at
# the start of a run (or where the last match ended) and never backtracks over it, so
# long runs cost linear time. An account number ends where its country's length is
# reached, whatever words or numbers follow.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32,}+",
}
BASE_KINDS = ["email", "ip", "card", "phone"]
# A text without these can't hold the kind; the test is much cheaper than the pattern.
_NEEDS = {"email": "@", "phone": "+", "ip": "."}
_SUPPORT = {"iban": r"(?i)iban|account|konto|compte|cuenta|bank", "secret": r"(?i)token|secret|password|passwd|api|key"}
#: Score of a span by its pattern alone, with its checksum, and with a context word; it counts from 0.5.
_BY_PATTERN, _BY_CHECKSUM, _BY_CONTEXT = 0.2, 0.5, 0.4
_CONTEXT = 40
# These two are no characters of any text; a text that holds the first gets the second instead.
_MARK, _OTHER = "\ufffe", "\uffff"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn test."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    return F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda a, c: F.when(c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97),
    ) == 1


def _confirmed(kind: str, match: Column, context: Column) -> Column:
    """Whether a proposed span counts."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "email":
        return F.lit(True)
    support = F.when(context.rlike(_SUPPORT[kind]), _BY_CONTEXT).otherwise(0.0)
    if kind == "iban":
        account = F.replace(match, F.lit(" "), F.lit(""))
        checksum = F.when(mod_97(account), _BY_CHECKSUM).otherwise(-1.0)
    else:
        checksum = F.when(match.rlike("[0-9]") & match.rlike("[A-Za-z]"), 0.0).otherwise(-1.0)
    return _BY_PATTERN + checksum + support >= 0.5


def _pieces(text: Column, kind: str) -> Column:
    """The text cut into pieces around the matches: every second piece is one."""
    marked = F.regexp_replace(text, PATTERNS[kind], f"{_MARK}$0{_MARK}")
    if kind in _NEEDS:
        marked = F.when(F.contains(text, F.lit(_NEEDS[kind])), marked).otherwise(text)
    return F.split(marked, _MARK)


def _clean(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), _MARK, _OTHER)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every document, spans as an array of (start, kind_order, kind, end).

    Positions count code points from 0, ends excluded; spans are sorted by start,
    then kind in the order of ``PATTERNS``.  Null texts count as empty and have no
    spans.  Rows equal in id and text count once; spans of different texts under
    one id are put together.
    """
    # A match becomes (length, match, text before it), any other piece only its length.
    def measured(kind: str) -> Column:
        pieces = _pieces(F.col("text"), kind)
        return F.transform(
            pieces,
            lambda p, i: F.struct(
                F.lit(list(PATTERNS).index(kind)).alias("kind_order"),
                i.alias("i"),
                F.length(p).alias("length"),
                F.when(i % 2 == 1, p).alias("match"),
                F.when(i % 2 == 0, F.right(p, F.lit(_CONTEXT))).alias("before"),
            ),
        )

    texts = docs.select(F.col(id_col).alias("doc_id"), _clean(F.col(text_col)).alias("text"))
    hashed = texts.select("doc_id", F.xxhash64("text").alias("hash"), F.explode(F.concat(*(F.filter(measured(k), lambda x: (x["length"] > 0) | (x["i"] == 0)) for k in PATTERNS))).alias("p"))
    pieces = hashed.select("doc_id", "hash", "p.*").distinct()
    order = Window.partitionBy("doc_id", "hash", "kind_order").orderBy("i")
    placed = pieces.withColumns({"end": F.sum("length").over(order), "context": F.lag("before").over(order)})
    verdict = F.lit(False)
    kind = F.lit(None).cast("string")
    for k, name in enumerate(PATTERNS):
        here = F.col("kind_order") == k
        verdict = F.when(here, _confirmed(name, F.col("match"), F.coalesce("context", F.lit("")))).otherwise(verdict)
        kind = F.when(here, name).otherwise(kind)
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "kind_order", kind.alias("kind"), F.col("end"))
    found = F.when(F.col("match").isNotNull() & verdict, span)
    return placed.groupBy("doc_id").agg(F.array_sort(F.collect_set(found)).alias("spans"))


def _masking(kind: str, pieces: str) -> Callable[[Column, Column], Column]:
    def mask(piece: Column, i: Column) -> Column:
        before = F.right(F.get(pieces, i - 1), F.lit(_CONTEXT))
        return F.when((i % 2 == 1) & _confirmed(kind, piece, before), f"[{kind.upper()}]").otherwise(piece)

    return mask


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every confirmed span replaced by its kind, such as ``[EMAIL]``.

    Kinds are masked one after another in the order of ``PATTERNS``.  Other columns
    stay as they are, and so do null texts and texts without personal data.
    """
    cut = "_pieces"
    while cut in docs.columns:
        cut = "_" + cut
    columns = docs.columns
    for kind in PATTERNS:
        docs = docs.withColumn(cut, _pieces(_clean(F.col(text_col)), kind))

        masked = F.array_join(F.transform(cut, _masking(kind, cut)), "")
        docs = docs.withColumn(text_col, F.when(F.size(cut) > 1, masked).otherwise(F.col(text_col)))
    return docs.select(*columns)
