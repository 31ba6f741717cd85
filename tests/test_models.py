import math

import pytest
from pyspark.sql import functions as F

from cinder.plans import claims, rental_models, rentals, tumor_models
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


def _metrics(df):
    return {r["metric"]: r["value"] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claims_levels_match_sql(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(claims.claims_category_levels(spark, d), claims.CLAIMS_CATEGORY_LEVELS_SQL, d)


def test_claims_regressions(spark):
    d = data_dir("sf0.01")
    total = spark.read.parquet(f"{d}/insurance_claims.parquet").count()
    b = _metrics(claims.claims_boosted_regression(spark, d))
    assert b["n_train"] + b["n_test"] == total
    f = _metrics(claims.claims_forest_regression(spark, d))
    assert f["n_trees"] == 4 and f["max_depth"] <= 3
    assert f["n_test"] > 0


def test_claims_regressions_beat_the_mean_on_enough_rows(spark):
    d = data_dir("sf0.1")
    b = _metrics(claims.claims_boosted_regression(spark, d))
    assert b["n_train"] >= 1000 and b["rmse_test"] < b["rmse_mean_baseline"]
    f = _metrics(claims.claims_forest_regression(spark, d))
    assert f["rmse_test"] < f["rmse_mean_baseline"]


def test_rental_regression_laws(spark):
    m = _metrics(rental_models.rental_demand_regression(spark, data_dir("sf0.01"),
                                                        grid={"maxDepth": (4, 6), "maxIter": (30,)}))
    assert m["rmse_test"] <= 0.6 * m["rmse_mean_baseline"]


def test_rental_backtest_learns_from_earlier_months_only(spark):
    found = rental_models.rental_demand_backtest(spark, data_dir("sf0.01")).orderBy("month").collect()
    hours = rentals.rentals(spark, data_dir("sf0.01"))
    assert len(found) == hours.selectExpr("substring(dteday, 1, 7)").distinct().count() - 12
    for before, after in zip(found, found[1:]):
        assert after["n_train"] == before["n_train"] + before["n_test"]
    assert all(r["rmse"] <= 0.8 * r["rmse_mean"] for r in found if r["n_train"] >= 1000 and r["n_test"] >= 100)

    start = hours.where("dteday < '2011-05'")
    changed = start.withColumn("cnt", F.when(F.col("dteday") >= "2011-04", 9 * F.col("cnt")).otherwise(F.col("cnt")))
    odd = start.limit(1).withColumn("dteday", F.lit("2011-2-30"))
    plain, other = (rental_models.backtest_by_month(df, first_months=2, rounds=3).collect()
                    for df in (start, changed.union(odd)))
    assert plain[0] == other[0] and plain[1] != other[1] and len(plain) == len(other) == 2
    assert rental_models.backtest_by_month(start.limit(0)).count() == 0


def test_tumor_models(spark):
    d = data_dir("sf0.01")
    pca = _metrics(tumor_models.tumor_pca_logistic(spark, d))
    assert 0 < pca["explained_variance_10"] <= 1 and pca["accuracy_test"] >= 0.82
    pcs = tumor_models.tumor_principal_components(spark, d).collect()
    assert len(pcs) == 10 and abs(pcs[-1]["cumulative"] - sum(r["explained"] for r in pcs)) < 1e-9
    assert all(pcs[i]["explained"] >= pcs[i + 1]["explained"] for i in range(9))
    en = tumor_models.tumor_elastic_net(spark, d).collect()
    assert len(en) == 32
    mn = tumor_models.tumor_multinomial_logistic(spark, d).collect()
    assert len(mn) == 62


def test_tumor_libsvm_round_trip(spark):
    d = data_dir("odd")
    out = tumor_models.tumor_libsvm_export(spark, d).collect()
    src = {r["id"]: r for r in spark.read.parquet(f"{d}/tumor_measures.parquet").collect()}
    assert len(out) == len(src)
    cols = tumor_models.measurement_columns(spark.read.parquet(f"{d}/tumor_measures.parquet"))
    for r in out:
        s = src[r["id"]]
        assert list(r["features"]) == [float(s[c]) for c in cols]
        assert r["label"] == (1.0 if s["diagnosis"] == "M" else 0.0)
        assert r["n_nonzero"] == sum(1 for c in cols if s[c] != 0)


def test_tumor_forest_and_clusters(spark):
    d = data_dir("sf0.01")
    m = _metrics(tumor_models.tumor_forest_evaluation(spark, d))
    assert m["n_trees"] == 10 and m["auc_roc"] > 0.8
    rows = tumor_models.tumor_kmeans(spark, d).collect()
    sizes = [sum(1 for r in rows if r["cluster"] == c) for c in (0, 1)]
    assert sizes[0] >= sizes[1]


def test_tumor_glm_and_bayes(spark):
    d = data_dir("sf0.01")
    glm = {r["term"]: r for r in tumor_models.tumor_binomial_glm(spark, d).collect()}
    assert set(glm) == {"intercept", "radius_mean", "texture_mean", "concavity_mean"}
    nb = tumor_models.tumor_naive_bayes(spark, d).collect()
    assert len(nb) == 26
    for cls in ("B", "M"):
        probs = [math.exp(r["log_prob"]) for r in nb if r["class"] == cls and r["feature"] != "prior"]
        assert abs(sum(probs) - 1.0) < 1e-9


def test_claims_models_accept_missing_inputs(spark):
    d = data_dir("odd")
    m = _metrics(claims.claims_forest_regression(spark, d))
    assert m["n_trees"] == 4 and m["n_test"] > 0


def test_kmeans_laws(spark):
    import numpy as np
    d = data_dir("sf0.01")
    out = {r["id"]: r for r in tumor_models.tumor_kmeans(spark, d).collect()}
    rows = tumor_models.standardized(tumor_models.tumors(spark, d)).select("id", "diagnosis", "z").collect()
    ids = [r["id"] for r in rows]
    x = np.array([r["z"].toArray() for r in rows])
    clusters = np.array([out[i]["cluster"] for i in ids])
    centres = np.array([x[clusters == c].mean(axis=0) for c in (0, 1)])
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == clusters).all()
    assert np.allclose([out[i]["distance"] for i in ids], dist[np.arange(len(ids)), clusters], rtol=1e-6)
    diag = np.array([r["diagnosis"] == "M" for r in rows])
    by_diag = sum(((x[diag == v] - x[diag == v].mean(axis=0)) ** 2).sum() for v in (True, False))
    assert dist[np.arange(len(ids)), clusters].sum() <= by_diag + 1e-6


def test_binomial_glm_matches_newton_fit(spark):
    import numpy as np
    d = data_dir("sf0.01")
    got = {r["term"]: r for r in tumor_models.tumor_binomial_glm(spark, d).collect()}
    rows = tumor_models.tumors(spark, d).select(*tumor_models.GLM_TERMS, "diagnosis").collect()
    x = np.array([[r[c] for c in tumor_models.GLM_TERMS] + [1.0] for r in rows])
    y = np.array([1.0 if r["diagnosis"] == "M" else 0.0 for r in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        step = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    for i, term in enumerate([*tumor_models.GLM_TERMS, "intercept"]):
        assert abs(got[term]["estimate"] - beta[i]) <= 1e-4 * max(1.0, abs(beta[i]))
        assert abs(got[term]["std_error"] - se[i]) <= 1e-3 * max(1.0, se[i])


def test_naive_bayes_matches_closed_form(spark):
    import numpy as np
    d = data_dir("sf0.01")
    got = {(r["class"], r["feature"]): r["log_prob"] for r in tumor_models.tumor_naive_bayes(spark, d).collect()}
    rows = tumor_models.tumors(spark, d).select(*tumor_models.NB_COLUMNS, "diagnosis").collect()
    n = len(rows)
    for cls in ("B", "M"):
        members = [r for r in rows if r["diagnosis"] == cls]
        assert abs(got[(cls, "prior")] - math.log(len(members) / n)) < 1e-12
        for c in tumor_models.NB_COLUMNS:
            cuts = np.percentile([r[c] for r in rows], [25, 50, 75])
            for b in range(4):
                k = sum(1 for r in members if sum(r[c] >= q for q in cuts) == b)
                expected = math.log((k + 1) / (3 * len(members) + 12))
                assert abs(got[(cls, f"{c}_bin{b}")] - expected) < 1e-9


def test_principal_components_match_eigen_decomposition(spark):
    import numpy as np
    d = data_dir("sf0.01")
    got = tumor_models.tumor_principal_components(spark, d).collect()
    df = tumor_models.tumors(spark, d)
    cols = tumor_models.measurement_columns(df)
    x = np.array([[r[c] for c in cols] for r in df.select(*cols).collect()])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(values)[::-1][:10]
    for k, j in enumerate(order):
        v = vectors[:, j] * (1 if vectors[np.abs(vectors[:, j]).argmax(), j] >= 0 else -1)
        assert abs(got[k]["explained"] - values[j] / len(cols)) < 1e-6
        assert abs(got[k]["loading_radius_mean"] - v[cols.index("radius_mean")]) < 1e-6
