import pytest
from pyspark.sql import functions as F

from cinder.operators import documents as dc
from cinder.plans.movies import MOVIE_SCHEMA

# A collection made up for the test: missing fields, an empty and a null list
# of actors, an actor named twice, and one document under two ids.
FILMS = [
    ("f1", "Quiet Harbour", 1971, "Oslo", ["Ines", "Tor", "Ines"], 1.0, (4.0, 2.0, "calm")),
    ("f2", "Nine Ladders", 1985, None, ["Tor"], 2.0, (3.0, 3.5, None)),
    ("f3", "Ladders Again", None, "Oslo", [], None, None),
    ("f4", "The Glass Tram", 2004, "Lima", None, 4.0, (5.0, 1.0, "long")),
    ("f5", "Quiet Harbour", 1971, "Oslo", ["Ines", "Tor", "Ines"], 1.0, (4.0, 2.0, "calm")),
    ("f6", "Tram", 2004, "Lima", ["Bo", "Ines"], 3.0, (2.0, None, "odd")),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(FILMS, MOVIE_SCHEMA)


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_counts_and_predicates(docs):
    assert dc.docs_count(docs, F.col("year") >= 1985).first()["n_matching"] == 3
    assert ids(dc.docs_match_element(docs, "actors", "Ines")) == ["f1", "f5", "f6"]
    both = dc.docs_match_all(docs, [F.col("year") >= 1985, F.array_contains("actors", "Tor")])
    assert ids(both) == ["f2"]
    assert ids(dc.docs_match_not_equal(docs, "year", 2004)) == ["f1", "f2", "f3", "f5"]
    found = [ids(dc.docs_match_regex(docs, "name", p)) for p in ("Tram$", "adders", "^Tram$")]
    assert found == [["f4", "f6"], ["f2", "f3"], ["f6"]]


def test_edits_and_grouping(docs):
    assert ids(dc.docs_delete_one(docs, F.col("name") == "Quiet Harbour")) == ["f2", "f3", "f4", "f5", "f6"]
    assert dc.docs_find_one(docs, F.col("city") == "Lima").first()["_id"] == "f4"
    assert dc.docs_group_keys(docs, F.col("year") < 2000, ["year", "duration"]).count() == 2
    assert dc.docs_average(docs, "duration").first()[0] == pytest.approx(11 / 5)
    assert dc.docs_average(docs, "duration", F.col("year") == 2004).first()[0] == pytest.approx(3.5)
    per_city = {r["city"]: r["avg_duration"] for r in dc.docs_group_average(docs, "city", "duration").collect()}
    assert per_city["Oslo"] == pytest.approx(1.0) and per_city["Lima"] == pytest.approx(3.5)
    assert dc.docs_argmax(docs, F.col("year") > 1980, "duration", ["name"]).first()["name"] == "The Glass Tram"
    assert dc.docs_project(docs, ["name", "length"]).columns == ["_id", "name"]


def test_insert_keeps_rejects_and_assigns(spark, docs):
    new = spark.createDataFrame([
        ("f2", "Taken Id", 1998, None, None, 2.5, None),
        ("g1", "Given Id", 2020, "Lima", ["Bo"], 2.0, None),
        ("g2", "Same Id", 2020, None, None, 2.0, None), ("g2", "Same Id, Other Film", 2021, None, None, 1.0, None),
        (None, "No Id", 2021, None, [], 1.0, None)], MOVIE_SCHEMA)
    collection, rejected = dc.docs_insert(spark, docs, new)
    rows = collection.select("_id", "origin").collect()
    assert ids(rejected) == ["f2", "g2"]
    assert sorted(r["_id"] for r in rows if r["origin"] == "inserted") == ["g1", "g2"]
    assert sum(r["origin"] == "existing" for r in rows) == 6
    assigned = [r["_id"] for r in rows if r["origin"] == "assigned"]
    assert len(assigned) == 1 and assigned[0] not in {f[0] for f in FILMS}
