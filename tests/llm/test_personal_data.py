import hashlib
import re

from pyspark.sql import functions as F

from retainery.llm.personal_data import find_personal_data, redact
from retainery.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in text.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def brute(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "")
            if valid(kind, m[0])]


# All of these are made up: documentation domains and addresses, test card and account numbers.
MADE_UP = [
    "mail a.b@c.example.com,x@y.example d@e f@g.h@i.j ok", "from 10.0.0.1 to 10.0.0.256 and 1.2.3.4.5.6.7.8, 001.02.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 and 4111111111111111", "+1 (415) 555-0100, +49 30 1234 and +1+2",
    "😀 é a@b.example.org 😀 +1 415 555 0100", "a@b.cd_x@e.fg 1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "IBAN GB82 WEST 1234 5698 7654 32 done",
    "ssn 219-09-9999 but 219-09-9998", "a@b.example " * 1200,
]


def test_basic_kinds_match_a_plain_search(table, odd_texts):
    texts = MADE_UP + odd_texts
    rows = find_personal_data(table(texts).withColumn("spans", F.lit(1))).collect()
    for row in rows:
        text = texts[row.doc_id]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in PATTERNS] == brute(text)
        assert all((text or "")[s.start:s.end] == s.text for s in row.spans)


def test_checksum_and_context_decide(table):
    found = {r.doc_id: [s.text for s in r.spans if s.kind not in PATTERNS] for r in find_personal_data(table(MADE_UP)).collect()}
    assert found[6] == ["GB82 WEST 1234 5698 7654 32"]
    assert found[7] == ["219-09-9999", "219-09-9998"]
    assert sum(map(len, found.values())) == 3


def test_context_reaches_back_over_earlier_matches(table):
    # Made-up numbers and addresses; the last number of the second text is too far from "SSN".
    texts = ["SSN: 219-09-9999, 219-09-9998", "SSN 219-09-9999 " + "." * 28 + " 219-09-9998", "ssn@mail.example 219-09-9999"]
    found = {r.doc_id: [s.text for s in r.spans if s.kind == "social_security"] for r in find_personal_data(table(texts)).collect()}
    assert found == {0: ["219-09-9999", "219-09-9998"], 1: ["219-09-9999"], 2: ["219-09-9999"]}
    masked = {r.doc_id: r.text for r in redact(table(texts)).collect()}
    assert masked[0] == "SSN: <SOCIAL_SECURITY>, <SOCIAL_SECURITY>"
    assert masked[1].endswith(". 219-09-9998")
    assert masked[2] == "<EMAIL> <SOCIAL_SECURITY>"


def test_account_number_ends_before_the_next_word(table):
    # Account numbers from public examples, in made-up sentences.
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "BE68539007547034"]
    texts = [f"pay to {number} BIC ABCDEF12 now" for number in numbers]
    found = {r.doc_id: [s.text for s in r.spans if s.kind == "iban"] for r in find_personal_data(table(texts)).collect()}
    assert found == {k: [number] for k, number in enumerate(numbers)}
    assert not any("BIC" not in r.text or "7034" in r.text for r in redact(table(texts)).collect())


def test_redacted_text_has_no_personal_data(table, odd_texts):
    rows = {r.doc_id: r.text for r in redact(table(MADE_UP + odd_texts)).collect()}
    assert rows[4] == "😀 é <EMAIL> 😀 <PHONE>"
    assert rows[len(MADE_UP)] is None
    assert all(not brute(text) for text in rows.values())


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for row in personal_data(spark, sf001).collect():
        spans = brute(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for k, *_ in spans) for kind in PATTERNS]
