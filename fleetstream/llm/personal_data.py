"""Personal data in texts, found with Spark SQL functions only.

Regular expressions propose spans, checks such as Luhn and mod-97 confirm them,
and words shortly before a span raise its score.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """How one kind of personal data looks, is confirmed, and is spoken of."""

    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    #: Characters taken by a match whose span is its first group instead; 0 if the match is the span.
    head: int = 0


def _digits(hit: Column) -> Column:
    return F.translate(hit, " ().+-", "")


def _mod_97(hit: Column) -> Column:
    """Whether an account number, its first four characters moved last, leaves 1 when divided by 97."""
    plain = F.translate(hit, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    code = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), F.ascii)
    return F.aggregate(code, F.lit(0), lambda rest, c: F.when(c >= 65, rest * 100 + c - 55).otherwise(
        rest * 10 + c - 48) % 97) == 1


#: Characters of a bank account number, by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """The first four characters of an account number; the whole number, as long as its country has it, is group 1.

    Codes of no known length take the longest run of 15 to 34 characters.
    """
    codes = {n: names.replace(" ", "|") for n, names in ACCOUNT_LENGTHS.items()}
    known = [f"(?:{names})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in codes.items()]
    other = f"(?!{'|'.join(codes.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return (rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join([*known, other])})(?![A-Za-z0-9])))"
            r"[A-Z]{2}[0-9]{2}")


#: Kinds in the order in which spans with the same start are listed. Each pattern
#: finds what its plain form in the comment finds, but runs in linear time: a
#: match starts where a run of its characters starts, or where the last match ended.
KINDS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  lambda hit: F.lit(True), 0.9, "mail|contact|write|reach"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), parts at most 255
    "ip": Kind(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
               lambda hit: hit.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\.|$)){4}$"),
               0.6, "address|server|host|login|ip"),
    # [0-9]([ -]?[0-9])+ with 14 to 19 digits, Luhn
    "card": Kind(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
                 lambda hit: F.call_function("luhn_check", _digits(hit)),
                 0.7, "card|visa|credit|pay"),
    # \+[0-9][ ().0-9-]+[0-9] with 10 to 15 digits
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(10, 15),
                  0.7, "call|phone|tel|mobile"),
    # two letters, two check digits, and as many more characters as the country has; mod-97
    "iban": Kind(_account_pattern(), _mod_97, 0.7, "account|bank|iban|transfer", head=4),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(kind: str, hits: Column, gaps: Column) -> Column:
    """Confirmed spans of one kind, from its matches and the text between them."""
    rank, spec = list(KINDS).index(kind), KINDS[kind]

    def follow(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        near = F.lower(F.right(x["gap"], F.lit(40))).rlike(spec.context)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        (F.lit(spec.score) + F.when(near, 0.1).otherwise(0.0)).alias("score"))
        good = spec.confirm(x["hit"])
        if spec.head:  # the next match may start within this span
            good = good & (start >= F.coalesce(F.get(state["spans"], F.size(state["spans"]) - 1)["end"], F.lit(0)))
        kept = F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + spec.head if spec.head else end).alias("at"), kept.alias("spans"))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda x: x["hit"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), follow, lambda s: s["spans"])
    return F.when(F.size(hits) > 0, found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "pii", min_score: float = 0.5) -> DataFrame:
    """Add column ``spans``: the personal data of the whole text, by start.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    and ``score``, which is higher where a word before it speaks of such data.
    Spans below ``min_score`` are left out. Matches of one kind don't overlap; a
    match that its check rejects is dropped and, but for account numbers, not tried again
    from within. A null or empty text has no spans. A column already named ``spans`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != spans]
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(F.struct(*kept).alias("row"), *[x for kind, spec in KINDS.items() for x in (
        F.regexp_extract_all(whole, F.lit(spec.pattern), F.lit(int(spec.head > 0))).alias(f"{kind}_hits"),
        F.split(whole, spec.pattern, -1).alias(f"{kind}_gaps"))])
    found = cut.select("row", F.array_sort(F.filter(
        F.concat(*[_spans(kind, F.col(f"{kind}_hits"), F.col(f"{kind}_gaps")) for kind in KINDS]),
        lambda s: s["score"] >= min_score)).alias(spans))
    return found.select("row.*", spans)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` is a digest of the e-mail, network, card and phone spans;
    ``spans`` lists these and the bank accounts.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "pii")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("pii")).alias("spans"))
