"""Personal data, secrets and URL verdicts. All addresses, numbers and keys are made up."""

import os
import random
import re

import pytest

from basketry.llm.private_data import find_private_data, private_spans
from basketry.llm.secret_scan import Rule, scan_versions
from basketry.llm.url_filter import filter_urls, fit_url_classifier
from tests.llm.texts import odd_documents

KEY = "AKIA" + "B7" * 8


def found(text):
    return [(s["kind"], text[s["start"]:s["end"]]) for s in private_spans(text)]


@pytest.mark.parametrize("text,want", [
    ("a@b.c_d@e.fg, x@@y.z @q.r", [("email", "a@b.c"), ("email", "_d@e.fg")]),
    ("1.2.3.4.5.6.7.8 and 1.2.3.256 1.2.3", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
    ("é 4111 1111-1111 1111 4111111111111112", []),
    ("é 4111 1111-1111 1111, 4111111111111112", [("card", "4111 1111-1111 1111")]),
    ("call +1 (234) 555-0199) or +12", [("phone", "+1 (234) 555-0199")]),
    ("pay GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("DE89370400440532013000 2024", [("iban", "DE89370400440532013000")]),
    ("GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00 EUR",
     [("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "DE89 3704 0044 0532 0130 00")]),
    ("REF NO12 DE89 3704 0044 0532 0130 00", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("DE893704004405320130001 DE88370400440532013000", []),
    ("ssn 123-45-6789", [("national_id", "123-45-6789")]), ("part 123-45-6789", []), ("", []),
])
def test_private_spans(text, want):
    assert found(text) == want


def test_private_data_of_odd_rows(spark):
    docs = odd_documents(spark, ["mail a@b.cd", "1" * 100_000, "a" * 100_000 + "@"])
    rows = find_private_data(docs).collect()
    assert len(rows) == docs.count() and [r.doc_id for r in rows if r.spans] == [0]
    assert find_private_data(docs.limit(0)).count() == 0


def test_secrets_and_ledger(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = odd_documents(spark, [f"é key {KEY}", "token = 'abc' password: \"hunter22\"", f"é key {KEY}",
                                 "f" * 24 + " " + "f" * 23])
    rows = {r.path: [tuple(s) for s in r.spans] for r in scan_versions(docs, ledger, "doc_id").collect()}
    assert rows[0] == rows[2] == [("access", 6, 6 + len(KEY))]
    assert rows[1] == [("assign", 14, 33)] and rows[3] == [("hex", 0, 24)]
    assert sum(map(bool, rows.values())) == 4
    blobs = spark.read.parquet(ledger).count()
    assert blobs == docs.select("text").na.fill("").distinct().count()
    # A later version of a file adds one blob; unchanged rules scan nothing else again.
    later = docs.select("doc_id", "text").union(spark.createDataFrame([(99, "new")], "doc_id long, text string"))
    assert scan_versions(later, ledger, "doc_id").count() == later.count()
    assert spark.read.parquet(ledger).count() == blobs + 1
    other = (Rule("word", "new"),)
    assert [r.path for r in scan_versions(later, ledger, "doc_id", rules=other).collect() if r.spans] == [99]
    assert scan_versions(docs.limit(0), ledger, "doc_id").count() == 0


# The plain patterns of the kinds that are always reported, and what a match must fulfil.
def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits_of(match):
    return re.sub(r"[^0-9]", "", match[0])


PRIVATE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits_of(m)) <= 15),
}
SECRET = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def plain_spans(text, kinds):
    return sorted((kind, *m.span()) for kind, (pattern, holds) in kinds.items()
                  for m in re.finditer(pattern, text) if holds(m))


def random_texts(pieces, count, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(pieces, k=rnd.randint(1, 40))) for _ in range(count)]


def test_private_spans_equal_plain_patterns():
    pieces = [*"0123456789.@+- ()aZ_%é\n", "4111 1111 1111 1111", "1.2.3.", "a.b@", "+1 555", "000", "255", "."]
    for text in random_texts(pieces, 20_000, 3):
        got = sorted((s["kind"], s["start"], s["end"]) for s in private_spans(text) if s["kind"] in PRIVATE)
        assert got == plain_spans(text, PRIVATE), text


def test_secrets_equal_plain_patterns(spark, tmp_path):
    pieces = [*"af09 :=\"'_.-é\nAZ", "password", "Token", "api_key", "APIKEY", "AKIA", "A1B2C3D4E5", "0123456789abcdef"]
    texts = random_texts(pieces, 3000, 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    for row in scan_versions(docs, str(tmp_path / "ledger")).collect():
        got = sorted(tuple(s) for s in row.spans if s.kind in SECRET)
        assert got == plain_spans(texts[row.path], SECRET), texts[row.path]


def test_addresses_with_very_many_zeros():
    assert found("0" * 5000 + "1.2.3.4 " + "9" * 5000 + ".1.2.3") == [("ip", "0" * 5000 + "1.2.3.4")]


def test_known_texts_are_not_scanned_again(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = odd_documents(spark, [f"é key {KEY}"] * 3)
    first = scan_versions(docs, ledger, "doc_id").collect()
    files = sorted(os.listdir(ledger))
    assert sorted(map(str, scan_versions(docs, ledger, "doc_id").collect())) == sorted(map(str, first))
    assert sorted(os.listdir(ledger)) == files


URLS = [(0, "http://A.Example.NET/en/x?q"), (1, "https://x.net/?a"), (2, "http://example.com/de/"),
        (3, "http://b.org/fr/1#x"), (4, None), (5, "no scheme"), (6, "http://x.net"), (7, "a://b://c"),
        (8, "http://notnet/"), (9, "http://x.net?y=/en/")]


def test_url_rules(spark):
    pages = spark.createDataFrame(URLS + URLS[:1], "page_id long, url string").selectExpr(
        "*", "'clash' as rule", "'clash' as verdict", "'clash' as host", "'clash' as fit")
    rows = {r.page_id: tuple(r)[1:] for r in filter_urls(pages).collect()}
    assert rows[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert rows[1] == ("x.net", "/", "net/", "block")
    assert rows[2][2:] == ("example.com/de/", "block") and rows[3][2:] == ("org/fr/", "allow")
    assert [rows[i][:3] for i in (4, 5, 6, 7, 8, 9)] == [
        ("", "", None), ("", "", None), ("x.net", "", None), ("b:", "//c", None),
        ("notnet", "/", None), ("x.net", "", None)]
    assert filter_urls(pages).count() == len(URLS) + 1 and filter_urls(pages.limit(0)).count() == 0


def test_url_models_on_held_out_urls():
    good = [f"https://news.site{i}.org/articles/{i * 37}" for i in range(200)]
    bad = [f"http://win-cash{i}.biz/?click={i * 91}" for i in range(200)]
    model = fit_url_classifier(good[:150], bad[:150])
    right = sum(map(model.accepts, good[150:])) + sum(not model.accepts(u) for u in bad[150:])
    assert right >= 98
