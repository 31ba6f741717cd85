import numpy as np
from pyspark.sql import functions as F

from cinder.llm.neighbours import hilbert_keys, nearest_neighbours
from cinder.llm.queries import embedding_neighbours
from tests.conftest import data_dir

SCHEMA = "vec_id bigint, embedding array<float>"


def exact(rows, query, k=5):
    """The k nearest by cosine in double precision, ties to the smaller id."""
    rows = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    own = dict(rows).get(query)
    near = [(-round(float(own @ v / np.linalg.norm(own) / np.linalg.norm(v)), 12), i) for i, v in rows if i != query]
    return [i for _, i in sorted(near)[:k]]


def test_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits).astype(int)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_against_exact_search(spark):
    folder = data_dir("sf0.1")
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = {}
    for r in embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = [len(set(ids) & set(exact(rows, query))) for query, ids in found.items()]
    assert len(found) == sum(i % 50 == 0 for i, _ in rows)
    assert sum(hits) / (5 * len(hits)) >= 0.9


def test_neighbours_within_a_cluster_of_near_copies(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=64)
    vectors = np.concatenate((centre + 0.003 * rng.normal(size=(2_000, 64)), rng.normal(size=(1_000, 64))))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.expr("vec_id < 2000 and vec_id % 100 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert len(found) == 20
    assert sum(len(ids & set(exact(rows, query))) for query, ids in found.items()) >= 0.9 * 5 * len(found)


def test_ties_go_to_the_smaller_ids(spark):
    """All cosines are zero, so every other vector ties."""
    rows = [(i, [float(i == j) for j in range(256)]) for i in range(256)]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(7), F.expr("vec_id % 50 = 0")).orderBy("rank").collect():
        assert r["score"] == 0
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: [i for i in range(6) if i != q][:5] for q in range(0, 256, 50)}


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(30)]
    rows += [(100 + i, rows[0][1]) for i in range(200)]  # copies of the first query
    rows += [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, []), (505, [1.0]),
             (506, [float("inf")] * 8), (None, rows[0][1])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("kept")).withColumn("key", F.lit(1))
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    usable = [(i, v) for i, v in rows if i is not None and i < 500]
    assert found == {i: exact(usable, i) for i, _ in usable if i % 10 == 0}
    assert nearest_neighbours(table.limit(0), F.col("vec_id") > 0).count() == 0
    assert nearest_neighbours(table.filter("vec_id = 7"), F.col("vec_id") > 0).count() == 0
