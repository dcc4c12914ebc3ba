import re

from cases import documents, with_odd_columns

from fleetstream.llm.personal_data import find_personal_data

# Addresses and numbers below are made up for the test.
TEXTS = [
    None, "", "write to ann@mail.example.org, bob@b.c_d@e.f or x@y", "login from 10.0.0.1.7 and 300.1.1.1 and 1.2.3.4",
    "card 4539 1488 0343 6467 and 4539 1488 0343 6468", "call +1 (555) 010-9999 or +12", "1 4539148803436467",
    "account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32", "é@é a@b.c", "9" * 5000, "a." * 5000, "a@b.c " * 300,
]


def _digits(hit):
    return re.sub("[^0-9]", "", hit)


def _luhn(hit):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(_digits(hit)))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(p) < 256 for p in h.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda h: 14 <= len(_digits(h)) <= 19 and _luhn(h)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda h: 10 <= len(_digits(h)) <= 15),
}


def test_spans_equal_the_plain_patterns(spark):
    found = {r.doc_id: r.pii for r in find_personal_data(with_odd_columns(documents(spark, TEXTS))).collect()}
    for i, text in enumerate(TEXTS):
        expected = {(k, m.start(), m.end()) for k, (p, good) in PLAIN.items() for m in re.finditer(p, text or "") if good(m[0])}
        assert {(s.kind, s.start, s.end) for s in found[i] if s.kind != "iban"} == expected
    assert [(s.kind, s.start) for s in found[7] if s.kind == "iban"] == [("iban", 8)]
    assert found[4][0].score > found[6][0].score if found[6] else True
    assert find_personal_data(documents(spark, [])).count() == 0


def test_account_numbers_end_where_their_country_ends_them(spark):
    # Example numbers; the texts are made up for the test.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO9386011117947",
               "MT84MALT011000012345MTLCAST001S", "FR14 2004 1010 0505 0001 3M02 606"]
    around = [("", " Please pay"), ("", " BIC COBADEFFXXX"), ("to ", " 100 EUR"), ("", " A"), ("IS12 ", ""), ("NR01 XY99 ", " 7."),
              ("", " GB82 WEST 1234 5698 7654 32 X")]
    texts = [before + number + after for number in numbers for before, after in around]
    found = {r.doc_id: r.pii for r in find_personal_data(documents(spark, texts)).collect()}
    places = iter(range(len(texts)))
    for number in numbers:
        for before, after in around:
            i = next(places)
            spans = [texts[i][s.start:s.end] for s in found[i] if s.kind == "iban"]
            assert spans == [number] + ["GB82 WEST 1234 5698 7654 32"] * ("GB82" in after)
    wrong = ["DE89 3704 0044 0532 0130 001", "DE89370400440532013000x", "GB83 WEST 1234 5698 7654 32 Please"]
    assert all(s.kind != "iban" for r in find_personal_data(documents(spark, wrong)).collect() for s in r.pii)
