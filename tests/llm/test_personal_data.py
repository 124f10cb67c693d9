"""Personal data against plain Python, on invented numbers and addresses."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from engagekit.llm.personal_data import KINDS, find_personal_data, redact, selected_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text or "")
            if passes(kind, m[0])]


def invented_texts(n=600):
    draw = random.Random(4)

    def number(size):
        return "".join(draw.choices("0123456789", k=size))

    makers = [lambda: number(16), lambda: number(16), lambda: "-".join(number(4) for _ in range(4)), lambda: number(3),
              lambda: f"+1 ({number(3)}) {number(3)}-{number(4)}", lambda: ".".join(str(draw.randrange(300)) for _ in range(4)),
              lambda: f"a.{number(2)}@mail{number(1)}.example.com", lambda: "x@y", lambda: "c_d@e.f_g@h-i.j", lambda: "é😀",
              lambda: "word", lambda: "1.2.3.4.5.6.7.8", lambda: "004.2"]
    return [draw.choice([" ", "  ", "\n", ", "]).join(draw.choice(makers)() for _ in range(draw.randrange(12)))
            for _ in range(n)]


def test_rules_equal_the_plain_patterns_and_near_ones_are_added(spark):
    texts = [*invented_texts(), None, "", "7536784127813050 4845168114407329 word"]
    long = {"a" * 300_000: [], "1" * 200_000: [], "+" + "(" * 100_000: [], "a.b@" + "c." * 50_000 + "d": [("email", 0, 100_005)]}
    expected = dict(enumerate([*map(plain_spans, texts), *long.values()]))
    texts += long
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert {i: [(s["kind"], s["start"], s["end"]) for s in spans if s["rule"]] for i, spans in found.items()} \
        == expected
    # Two numbers side by side, which the rule reads as one that is too long.
    assert [(s["kind"], s["start"], s["end"]) for s in found[602]] == [("card", 0, 16), ("card", 17, 33)]
    assert all(s["end"] - s["start"] > 4 for spans in found.values() for s in spans)


def test_few_addresses_among_very_many_numbers_are_learned(spark):
    # Invented numbers and addresses.
    numbers = spark.range(200_000).selectExpr("id", "'card' as kind", "cast(4000000000000000 + id * 7919 as string) as match")
    addresses = spark.range(1, 3).selectExpr("id", "'email' as kind", "concat('name', id, '@example.com') as match")
    spans = numbers.unionAll(addresses).selectExpr(
        "id as row", "kind", "0 as start", "length(match) as end", "match", "' ' as before", "' ' as after")
    assert selected_spans(spans).filter("kind = 'email'").count() == 2


def test_odd_tables_and_redaction(spark, odd_docs, no_docs):
    assert find_personal_data(no_docs).count() == 0
    found = find_personal_data(odd_docs).collect()
    assert len(found) == odd_docs.count() and not any(r["spans"] for r in found)
    text = "Écris à a.b@c.de ou +1 (017) 555-7713."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = find_personal_data(docs).join(docs, "doc_id")
    assert spans.select(redact(F.col("text"), F.col("spans"))).first()[0] == "Écris à <email> ou <phone>."
