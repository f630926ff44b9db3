"""Personal data and secrets against a plain loop over Python's matches.

All identifiers, numbers and credentials here are made up for the tests."""

import random
import re

from emporium.llm.personal_data import KINDS, find_personal_data
from emporium.llm.secret_ledger import RULES, Rule, find_secrets

PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SECRET = {"assign": r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
          "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
BITS = ["a.b%c", "@", "x-1.org", ".", ".com", " ", "-", "é", "😀", "\n", "12", "255", "256", "007", "1.2.3.4", "4012 8888 8888 1881",
        "5555555555554444", "+1 (555) 010-9999", "+", "(", ")", "+44 20", "0000000000000000000", "9", "2.3.4.5.6.7.8.9",
        "token", "API_KEY", "secret", " = ", ":", '"', "'", "hunter2", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "abc123", "="]


def random_texts(n=400):
    rng = random.Random(11)
    return [None, "", *("".join(rng.choices(BITS, k=rng.randint(1, 40))) for _ in range(n)),
            "1.1.1.1 " * 500, "1" * 9000, "a." * 9000, "x" * 50 + "@" + "y." * 500]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def keeps(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
            "assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}[kind]()


def matches(patterns, text):
    return [(n, m.start(), m.end()) for n, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if keeps(k, m)]


def test_seed_spans_equal_plain_matching(spark):
    texts = random_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert [tuple(s) for s in got[i].seeds] == sorted(matches(PERSONAL, t)), t
        assert set(got[i].seeds) <= set(got[i].spans)


def test_contexts_find_unseen_forms(spark):
    rows = [(i, f"word{i} my phone +1 555 01{i:02d} 99{i:02d} end") for i in range(20)]
    rows += [(100, "so my phone 5550100123 end"), (101, "this lot number 5550100123999 end")]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(
        [(i, t.replace("55 01", "5501").replace(" 99", "99")) for i, t in rows], "doc_id long, text string")).collect()}
    assert not got[100].seeds and [tuple(s) for s in got[100].spans] == [(KINDS.index("phone"), 12, 22)]
    assert not got[101].spans


def test_contexts_find_numbers_written_in_groups(spark):
    rows = [(i, f"word{i} my phone +155501{i:02d}99{i:02d} or at desk7 phone +155502{i:02d}99{i:02d} end") for i in range(20)]
    unseen = ["079 123 45 67", "(555) 123-4567", "555 - 123 - 4567", "5550100123"]
    rows += [(100 + i, f"so on 3 May my phone {x} end") for i, x in enumerate(unseen)]
    rows += [(200 + i, f"the 12 at desk4 phone {x} end") for i, x in enumerate(unseen)]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[20:]:
        start = text.index(unseen[i % 100])
        assert [tuple(s) for s in got[i].spans] == [(KINDS.index("phone"), start, start + len(unseen[i % 100]))], text


def test_secrets_equal_plain_matching_and_are_scanned_once(spark, tmp_path):
    texts = random_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts)], "doc_id long, text string, blob string")
    ledger = f"file://{tmp_path}/ledger"
    got = {r.doc_id: r.spans for r in find_secrets(docs, ledger).collect()}
    assert len(got) == 2 * len(texts)
    for i, t in enumerate(texts + texts):
        assert [tuple(s) for s in got[i]] == sorted((a, n, b) for n, a, b in matches(SECRET, t)), t
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for t in texts})
    again = {r.doc_id: r.spans for r in find_secrets(docs, ledger).collect()}
    assert again == got and spark.read.parquet(ledger).count() == scanned
    changed = RULES | {"hex": Rule(r"[0-9a-f]{40,}+", version=2)}
    find_secrets(docs.limit(3), ledger, changed).count()
    assert spark.read.parquet(ledger).filter("scans[0].rule = 'hex@2' and size(scans) = 1").count() > 0


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).count() == 0
    assert find_secrets(docs, f"file://{tmp_path}/ledger").count() == 0
