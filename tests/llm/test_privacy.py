"""Personal data found by expressions equals a plain search; all values here are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ovenflow.llm import privacy

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_equals_plain_search(spark):
    rng = random.Random(4)
    parts = ["a.b@c.d", "@", "x@y", "é", "1.2.3.4", "256.1.1.1", ".5", "4539 1488 0343 6467", "4539148803436467", "-", " ", "+49 (30) 1234-567", "+", "0", "12", "😀", "a", ".", "(", "u@v-w.x.y+z@q.r", "007.1.1.0255"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "9" * 50_000, "a" * 200_000, "1." * 50_000, "+1 " * 30_000, "9 " * 40_000 + "x", "é" * 99_999 + " a@b.c"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    text = F.coalesce("text", F.lit(""))
    for r in df.select("id", privacy.personal_spans(text).alias("s")).collect():
        if set(texts[r["id"]] or "") in ({"a"}, {"9"}, {"1", "."}):  # the plain search takes minutes on such runs
            assert len(r["s"]) == texts[r["id"]].count("1.1.1.1.")
            continue
        assert [(s["kind"], s["start"], s["end"]) for s in r["s"]] == plain_spans(texts[r["id"]]), texts[r["id"]]


def test_telling_words_go_too(spark):
    filler = ["red", "blue", "green", "old", "new", "near", "far", "high"]
    rng = random.Random(1)
    some = lambda: " ".join(rng.choice(filler) for _ in range(6))
    docs = [(i, f"{some()} write to Zebulon at z@corp.example today {some()}") for i in range(5)]
    docs += [(10 + i, f"{some()} write to all today at noon {some()}") for i in range(60)]
    docs += [(90, None), (91, ""), (None, "a@b.c"), (0, docs[0][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, spans int")
    found = privacy.find_personal_data(df)
    rows = found.withColumn("clean", privacy.without_spans(F.coalesce("text", F.lit("")), F.col("spans"))).collect()
    assert len(rows) == len(docs)
    for r in rows:
        if r["doc_id"] is not None and r["doc_id"] < 5:
            assert [s["value"] for s in r["spans"]] == ["z@corp.example", "zebulon"]
            assert "<email>" in r["clean"] and "Zebulon" not in r["clean"] and "write to" in r["clean"]
        elif r["doc_id"] is None:
            assert r["clean"] == "<email>"
        else:
            assert r["spans"] == [] and r["clean"] == (r["text"] or "")
    assert privacy.find_personal_data(df.limit(0)).collect() == []


def test_telling_words_go_everywhere(spark):
    docs = [(i, f"write to Zebulon at z@corp.example today {'and so on ' * 20} said Zebulon") for i in range(5)]
    docs += [(5, "ask ZEBULON, not corp"), (None, "Zebulon")] + [(10 + i, "write to all at noon today and so on said corp") for i in range(400)]
    found = privacy.find_personal_data(spark.createDataFrame(docs, "doc_id int, text string"))
    for r in found.withColumn("clean", privacy.without_spans(F.col("text"), F.col("spans"))).collect():
        assert "zebulon" not in r["clean"].lower() and r["text"].lower().count("zebulon") == sum(s["value"] == "zebulon" for s in r["spans"])
        assert all(r["text"][s["start"] : s["end"]].lower() == s["value"] for s in r["spans"])


def test_words_near_rare_values(spark):
    docs = [(i, f"all is well, Zebulon reads a{i}@corp.example at noon") for i in range(6)]
    docs += [(10 + i, "all is well, nobody reads at noon") for i in range(200)]
    for r in privacy.find_personal_data(spark.createDataFrame(docs, "doc_id int, text string")).collect():
        assert [s["value"] for s in r["spans"]] == ([f"a{r['doc_id']}@corp.example", "zebulon"] if r["doc_id"] < 6 else [])


def test_overlapping_spans(spark):
    kind = "array<struct<kind:string,start:int,end:int,value:string>>"
    df = spark.createDataFrame([("abcdefghij", [("ip", 2, 5, ""), ("card", 4, 6, ""), ("remove", 8, 9, "")])], f"t string, s {kind}")
    assert df.select(privacy.without_spans(F.col("t"), F.col("s"))).first()[0] == "ab<ip>ghj"
