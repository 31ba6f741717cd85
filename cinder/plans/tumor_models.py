"""Diagnosis models on ``tumor_measures``: PCA, penalised and softmax
logistic regression, forests from LIBSVM input, k-means, a binomial GLM
and naive Bayes.  Splits are keyed by ``id``."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, RFormula, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.ml import evaluation as ev
from cinder.ml import features as fe
from cinder.ml import models
from cinder.operators import profile, sampling
from cinder.operators.relational import align_predictions, cached
from cinder.plans.tumors import measurement_columns, tumors
from cinder.session import run_folder
from cinder.sources import lines
from cinder.sources.files import libsvm_scan, libsvm_write

SPLIT_SEED = 42


def labelled(df: DataFrame) -> DataFrame:
    """Diagnosis 'M' as label 1 and the measurements as a feature vector."""
    return fe.assembler(measurement_columns(df), "features").transform(
        df.withColumn("label", (F.col("diagnosis") == "M").cast("double")))


def split(df: DataFrame, weights=(0.7, 0.3)) -> list[DataFrame]:
    """Parts by weight, keyed by id."""
    return sampling.keyed_split(df, list(weights), key_cols=["id"], seed=SPLIT_SEED)


def standardized(df: DataFrame) -> DataFrame:
    """Measurements standardised over all rows (mean 0, sample deviation 1)."""
    data = labelled(df)
    scaler = StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True)
    return scaler.fit(data).transform(data)


def tumor_pca_logistic(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Standardise, project onto ``k`` components and classify; all steps
    fitted on the training part and saved as one pipeline."""
    run = run_folder(spark, "tumor_pca_logistic")
    train, test = split(labelled(tumors(spark, sf_dir)))
    pipeline = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True),
        PCA(k=k, inputCol="z", outputCol="pcs"),
        models.logistic(max_iter=100).setFeaturesCol("pcs")])
    model = pipeline.fit(train)
    model.write().save(f"{run}/model")
    pca = model.stages[1]
    return ev.metric_rows(spark, {
        "accuracy_test": ev.accuracy(model.transform(test)),
        "explained_variance_10": float(sum(pca.explainedVariance.toArray())),
        "n_train": train.count(), "n_test": test.count()})


def tumor_principal_components(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Leading components of the correlation matrix: explained and cumulative
    variance, and the (sign-normalised) loading of ``radius_mean``."""
    df = tumors(spark, sf_dir)
    cols = measurement_columns(df)
    model = PCA(k=k, inputCol="z", outputCol="pcs").fit(standardized(df))
    explained = model.explainedVariance.toArray()
    loadings = model.pc.toArray()
    rows, total = [], 0.0
    for j in range(k):
        col = loadings[:, j]
        sign = 1.0 if col[abs(col).argmax()] >= 0 else -1.0
        total += float(explained[j])
        rows.append((j + 1, float(explained[j]), total, sign * float(col[cols.index("radius_mean")])))
    return spark.createDataFrame(
        rows, "component int, explained double, cumulative double, loading_radius_mean double")


def export_libsvm(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write label and measurements as headerless LIBSVM and read them back.

    LIBSVM lines carry no id; the ids lie beside them in the same order.
    """
    lines.write_with_keys(labelled(df).select("id", "label", "features"), ["id"], path, libsvm_write)
    back = lines.numbered_lines(libsvm_scan(spark, f"{path}/lines/batch=0", len(measurement_columns(df))))
    return (back.join(lines.line_keys(spark, path), ["file", "line"])
            .select("id", "label", vector_to_array("features").alias("features"))
            .select("id", "label", F.size(F.filter("features", lambda x: x != 0.0)).alias("n_nonzero"), "features"))


def tumor_libsvm_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tumour rows written as LIBSVM and read back with their ids."""
    path = f"{run_folder(spark, 'tumor_libsvm_export')}/tumors.libsvm"
    return export_libsvm(spark, tumors(spark, sf_dir), path)


def tumor_forest_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """From LIBSVM input: class balance, a 10-tree forest, test error, ROC
    and PR areas; the forest's rules are written as text."""
    run = run_folder(spark, "tumor_forest_evaluation")
    rows = export_libsvm(spark, tumors(spark, sf_dir), f"{run}/tumors.libsvm").withColumn(
        "features", array_to_vector("features"))
    balance = rows.agg(F.count_if(F.col("label") == 0).alias("n0"),
                       F.count_if(F.col("label") == 1).alias("n1")).first()
    train, test = split(rows)
    forest = models.forest_classifier(trees=10, depth=4, impurity="gini").fit(train)
    spark.createDataFrame([(forest.toDebugString,)], "value string").write.text(f"{run}/rules")
    scored = forest.transform(test).persist()
    errors, rate = ev.error_counts(scored)
    out = ev.metric_rows(spark, {
        "n_label_0": balance["n0"], "n_label_1": balance["n1"],
        "ratio_1_to_0": balance["n1"] / balance["n0"] if balance["n0"] else float("nan"),
        "error_count": errors, "error_rate": rate,
        "auc_roc": ev.auc_roc(scored, score="probability"),
        "auc_pr": ev.auc_pr(scored, score="probability"),
        "n_trees": forest.getNumTrees})
    scored.unpersist()
    return out


def tumor_kmeans(spark: SparkSession, sf_dir: str, k: int = 2) -> DataFrame:
    """Two clusters of standardised measurements with each row's squared
    distance to its centre; cluster 0 is the larger one."""
    data = standardized(tumors(spark, sf_dir))
    model = models.kmeans(k=k).setFeaturesCol("z").fit(data)
    centres = [c.tolist() for c in model.clusterCenters()]
    assigned = model.transform(data).select("id", "prediction", vector_to_array("z").alias("z"))
    sizes = {r["prediction"]: r["count"] for r in assigned.groupBy("prediction").count().collect()}
    order = sorted(range(k), key=lambda c: (-sizes.get(c, 0), centres[c][0]))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    centre = F.create_map(*[x for i, c in enumerate(centres)
                            for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))])
    sq = F.aggregate(F.zip_with("z", centre[F.col("prediction")], lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, x: acc + x)
    return assigned.select("id", relabel[F.col("prediction")].alias("cluster"), sq.alias("distance"))


GLM_TERMS = ("radius_mean", "texture_mean", "concavity_mean")


def tumor_binomial_glm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logit model of diagnosis on three measurements with a coefficient
    summary (estimate, standard error, z value, two-sided p value)."""
    df = tumors(spark, sf_dir).withColumn("malignant", (F.col("diagnosis") == "M").cast("double"))
    formula = RFormula(formula="malignant ~ " + " + ".join(GLM_TERMS))
    data = formula.fit(df).transform(df)
    model = models.binomial_glm().fit(data)
    summary = model.summary
    se = summary.coefficientStandardErrors
    estimates = [*model.coefficients.toArray(), model.intercept]
    terms = [*GLM_TERMS, "intercept"]
    rows = []
    for i, term in enumerate(terms):
        z = estimates[i] / se[i]
        rows.append((term, float(estimates[i]), float(se[i]), float(z),
                     float(math.erfc(abs(z) / math.sqrt(2)))))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double")


NB_COLUMNS = ("radius_mean", "texture_mean", "smoothness_mean")


def quartile_bins(df: DataFrame, cols) -> DataFrame:
    """Each column cut at its three exact quartiles into bins 0-3; a value
    equal to a cut goes to the upper bin."""
    cuts = {r["column"]: r["q"] for r in profile.exact_quantiles(df, cols, (0.25, 0.5, 0.75)).collect()}
    out = df
    for c in cols:
        out = out.withColumn(f"{c}_bin", sum(((F.col(c) >= F.lit(x)).cast("int") for x in cuts.get(c, ())),
                                             F.lit(0)))
    return out


def tumor_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multinomial naive Bayes over one-hot quartile bins (Laplace 1):
    per class, the smoothed log probability of every indicator and the prior."""
    df = quartile_bins(tumors(spark, sf_dir), NB_COLUMNS)
    names = [f"{c}_bin{b}" for c in NB_COLUMNS for b in range(4)]
    data = df.select("diagnosis", F.array(*[
        (F.col(f"{c}_bin") == b).cast("double") for c in NB_COLUMNS for b in range(4)
    ]).alias("x")).select("diagnosis", array_to_vector("x").alias("features"),
                          (F.col("diagnosis") == "M").cast("double").alias("label"))
    model = models.naive_bayes(smoothing=1.0).fit(data)
    theta = model.theta.toArray()
    counts = {r["diagnosis"]: r["count"] for r in data.groupBy("diagnosis").count().collect()}
    total = sum(counts.values())
    rows = []
    for k, cls in enumerate(["B", "M"]):
        for j, name in enumerate(names):
            rows.append((cls, name, float(theta[k, j])))
        rows.append((cls, "prior", math.log(counts.get(cls, 0) / total) if counts.get(cls) else None))
    return spark.createDataFrame(rows, "class string, feature string, log_prob double")


def tumor_multinomial_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Softmax regression with one weight row per class."""
    df = tumors(spark, sf_dir)
    data = labelled(df)
    model = models.logistic(max_iter=100, reg=0.3, mix=0.8, family="multinomial").fit(data)
    return models.coefficients(spark, model, measurement_columns(df), classes=["B", "M"])


def tumor_elastic_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Penalised binary logistic regression (10 iterations, 0.05, 0.3) on
    a 70% split; weights, intercept and held-out accuracy."""
    df = tumors(spark, sf_dir)
    train, test = split(labelled(df))
    model = models.logistic(max_iter=10, reg=0.05, mix=0.3).fit(train)
    rows = [(name, float(w)) for name, w in zip(measurement_columns(df), model.coefficients.toArray())]
    rows += [("intercept", float(model.intercept)),
             ("accuracy_test", ev.accuracy(model.transform(test)))]
    return spark.createDataFrame(rows, "feature string, weight double")


def tumor_models_compared(spark: SparkSession, sf_dir: str, resamples: int = 2_000, seed: int = 7) -> DataFrame:
    """A forest against a logistic regression on the same held-out tumours:
    how often each is right alone, and how far the difference can be trusted."""
    train, test = split(labelled(tumors(spark, sf_dir)))
    with cached(train.select("label", "features")) as rows:
        fitted = {"forest": models.forest_classifier(trees=10, depth=4, impurity="gini").fit(rows),
                  "logistic": models.logistic(max_iter=100).fit(rows)}
    pairs = test.select("id", "label")
    for name, model in fitted.items():
        predicted = model.transform(test.select("id", "features")).select("id", F.col("prediction").alias(name))
        pairs = align_predictions(pairs, predicted, "id")
    right = {name: F.col(name) == F.col("label") for name in fitted}
    judged = pairs.select("id", *(right[name].cast("int").alias(name) for name in fitted))
    counts = judged.agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(F.col("forest") * F.col("logistic")).alias("both_right"),
        F.count_if(F.col("forest") > F.col("logistic")).alias("only_forest"),
        F.count_if(F.col("forest") < F.col("logistic")).alias("only_logistic"),
        F.count_if((F.col("forest") == 0) & (F.col("logistic") == 0)).alias("both_wrong"))
    low, high = ev.paired_bootstrap(judged.withColumn("gain", F.col("logistic") - F.col("forest")), "gain", ["id"],
                                    resamples, seed).first()
    gain = (F.col("only_logistic") - F.col("only_forest")) / F.col("n_test")
    return counts.select("*", gain.alias("gain"), F.lit(low).cast("double").alias("low"),
                         F.lit(high).cast("double").alias("high"))
