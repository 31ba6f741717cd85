import datetime as dt

from pyspark.sql import functions as F

from cinder.functions.invoice import parse_invoices
from cinder.operators import search
from cinder.streaming.people import parse_people

# Payloads made up for the test, covering the dirty forms a producer sends.
PAYLOADS = [
    ("1086 , 2621 , 24 , 2026-03-02 02:07:31", (1086, "2621", 24, True, True)),
    ("007,12,+5,2026-03-02 00:00:00", (7, "12", 5, True, True)),
    ("12,3,-3,2026-03-02 00:00:00,promo", (12, "3", -3, True, True)),
    ("12,3,40.5,2026-03-02 00:00:00", (12, "3", None, False, False)),
    ("12,3,NaN,2026-03-02 00:00:00", (12, "3", None, False, False)),
    ("12,3,ten,2026-03-02 00:00:00", (12, "3", None, False, False)),
    ("12,3,,2026-03-02 00:00:00", (12, "3", None, False, False)),
    ("12,3,7", (12, "3", 7, False, False)),
    ("12,3,7,not a time", (12, "3", 7, True, False)),
    ("-12,3,7,2026-03-02 00:00:00", (None, "3", 7, False, False)),
    ("#xxxxxxxx", (None, None, None, False, False)),
    ("", (None, None, None, False, False)),
    (None, (None, None, None, False, False)),
    ("99999999999999999999,1,1,2026-03-02 00:00:00", (None, "1", 1, False, False)),
]


def test_parse_invoice_payloads(spark):
    rows = [(i, None if p is None else p.encode()) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "offset long, value binary").withColumn("key", F.lit(None).cast("binary"))
    got = {r["offset"]: r for r in parse_invoices(df).collect()}
    for i, (_, (custid, product, qty, has_qty, valid)) in enumerate(PAYLOADS):
        r = got[i]
        assert (r["custid"], r["productid"], r["qty"], r["has_quantity"], r["valid"]) == \
            (custid, product, qty, has_qty, valid), PAYLOADS[i]
    assert got[0]["event_time"] == dt.datetime(2026, 3, 2, 2, 7, 31)


def test_parse_people_lines(spark):
    # Lines made up for the test.
    lines = ["Ann;41", " Bob ; 40 ", "name;age", "Cid;forty", "Dee,44", "Eve;45;x", "", " ;50",
             "Fay;+42", "Gus;41.5", None]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r["i"]: (r["name"], r["age"], r["fits"]) for r in parse_people(df).collect()}
    assert got[0] == ("Ann", 41, True) and got[1] == ("Bob", 40, True) and got[8] == ("Fay", 42, True)
    assert [i for i, v in got.items() if v[2]] == [0, 1, 8]


def test_search_terms_and_bm25(spark, scratch_dir):
    # Store texts made up for the test.
    docs = spark.createDataFrame([
        (1, "Java Shop", "Coffee-shop! Shop Shop"), (2, "Tea Room", None),
        (3, "Café Ünïcode", "coffee shop shopping"), (4, "Shopping mall", "java")],
        "_id long, name string, description string")
    terms = [r[0] if r[0] is None else list(r[0])
             for r in docs.orderBy("_id").select(search.terms(F.col("description"))).collect()]
    assert terms[0] == ["coffee", "shop", "shop", "shop"] and terms[1] is None
    fields, index = ["name", "description"], f"{scratch_dir}/index"
    search.write_index(docs, "_id", fields, index)
    any_ids = sorted(r["_id"] for r in search.search_any(docs, "_id", index, ["SHOP", "java"]).collect())
    assert any_ids == [1, 3, 4]
    phrase = sorted(r["_id"] for r in search.search_phrase(docs, "_id", fields, index, "coffee shop").collect())
    assert phrase == [1, 3]
    repeated = search.search_phrase(docs, "_id", fields, index, "shop shop shop").collect()
    assert [r["_id"] for r in repeated] == [1]
    assert search.search_phrase(docs, "_id", fields, index, "java coffee").count() == 0
    text = F.concat_ws(" ", "name", F.coalesce("description", F.lit("")))
    ranked = search.bm25_top_k(docs, "_id", index, ["java", "coffee", "shop"], k=3).collect()
    # Brute force over the same tokens.
    import math
    toks = {r["_id"]: list(r["t"]) for r in docs.select("_id", search.terms(text).alias("t")).collect()}
    n, avgdl = len(toks), sum(len(t) for t in toks.values()) / len(toks)
    def score(t):
        s = 0.0
        for q in ["java", "coffee", "shop"]:
            tf = t.count(q)
            if tf:
                df_ = sum(1 for u in toks.values() if q in u)
                idf = math.log(1 + (n - df_ + 0.5) / (df_ + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
        return s
    expected = sorted(((score(t), i) for i, t in toks.items() if score(t) > 0), key=lambda x: (-x[0], x[1]))[:3]
    assert [(r["_id"], r["rank"]) for r in ranked] == [(i, k + 1) for k, (_, i) in enumerate(expected)]
    for r, (s, _) in zip(ranked, expected):
        assert abs(r["score"] - s) < 1e-9
