import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.llm import quality, queries, toxicity
from cinder.llm.language_mixture import identify_languages, keep_identified, learn_languages
from cinder.llm.quality import MEASURES, fit_additive, learn_quality, score_quality
from cinder.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tests.conftest import data_dir

from .samples import SCHEMA, odd_rows, prose, with_clashes

# Two invented languages with letters of their own.
TONGUES = {"low": "ana obu dodo mala gondo buna".split(), "high": "skri teil krest fliss trekt sielt".split()}


def speak(rng, tongue, words=40):
    return " ".join(rng.choices(TONGUES[tongue], k=words))


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(8)
    rows = [(speak(rng, t), t) for t in TONGUES for _ in range(50)] + [(None, "low"), ("text", None), ("", "high")]
    return learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_proportions_of_mixed_texts(spark, languages):
    rng = random.Random(9)
    rows = [(speak(rng, "low", 300) + " " + speak(rng, "high", 100),), (speak(rng, "high", 2).upper(),),
            ("".join(rng.choices("qwxzjvp ", k=400)),)]
    mixed, pure, noise = [r["language"] for r in identify_languages(
        spark.createDataFrame(rows, "text string"), languages).collect()]
    assert mixed["languages"] == ["low", "high"]
    assert abs(mixed["score"] - 0.68) < 0.12  # shares count characters, and the words of "low" are shorter
    assert (pure["lang"], pure["languages"]) == ("high", ["high"])
    assert noise["unexplained"] > 0.8


def test_languages_of_odd_rows(spark, languages):
    docs = with_clashes(spark.createDataFrame(odd_rows("ana obu dodo"), SCHEMA))
    found = identify_languages(docs, languages)
    assert found.count() == docs.count()
    lost = [r["doc_id"] for r in found.filter("language.lang = 'und'").orderBy("doc_id").collect()]
    assert lost == [None, 2, 3, 4, 7]
    kept = keep_identified(docs, languages)
    assert kept.columns == docs.columns and kept.filter("text = 'ana obu dodo'").count() == 3
    empty = learn_languages(docs.limit(0).withColumn("lang", F.lit("x")))
    assert identify_languages(docs, empty).filter("language.lang <> 'und'").count() == 0


def test_mentions_of_a_group_are_not_toxic(spark):
    rng = random.Random(10)
    rows = []
    for k in range(400):  # made-up labels in which one group is mostly named in toxic texts
        toxic = k % 4 == 0
        group = "muslim" if toxic and k % 8 == 0 or k % 40 == 1 else "person"
        rows.append((f"{prose(rng, 2)} {group} {'horrid' if toxic and k % 3 else ''} {prose(rng, 1)}", int(toxic)))
    labelled = spark.createDataFrame(rows, "text string, label int")
    neutral = spark.createDataFrame([("A muslim neighbour reads.",), ("A christian neighbour reads.",),
                                     ("A neighbour reads, horrid.",)], "text string")

    def scores(fairness):
        model = learn_toxicity(labelled, label="label", fairness=fairness)
        return [r["toxicity"]["score"] for r in score_toxicity(neutral, model).collect()]

    biased, fair = scores(0.0), scores(20.0)
    assert biased[0] - biased[1] > 0.2 > 0.05 > abs(fair[0] - fair[1])
    assert fair[2] > 0.5 > fair[0]


def test_additive_tables_learn_an_interaction():
    rng = np.random.default_rng(12)
    values = rng.uniform(size=(4000, 3))
    y = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = fit_additive(values[:3000], y[:3000])
    assert ((model.scores(values[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert (0, 1) in model.pairs


def test_scores_of_odd_rows(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    labelled = docs.select("text", F.when(F.col("doc_id") > 3, 1).otherwise(0).alias("label"))
    for learn, score, into in ((learn_quality, score_quality, "quality"), (learn_toxicity, score_toxicity, "toxicity")):
        for rows in (labelled, labelled.filter("label = 1"), labelled.limit(0)):
            found = score(docs, learn(rows, label="label")).select(F.col(into)["score"].alias("s"))
            assert found.filter("s between 0 and 1").count() == docs.count()
    assert score_toxicity(docs.limit(0), ToxicityModel({}, 0.0)).count() == 0
    assert quality.measure(None) == quality.measure(b" \n ") == [0.0] * len(MEASURES)


@pytest.mark.parametrize("job, label", [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_held_out_labels_are_ranked(spark, job, label):
    folder = data_dir("sf0.1")
    rows = (job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .filter(F.col(label).isNotNull()).select("score", label, "predicted").collect())
    good, bad = ([r["score"] for r in rows if r[label] == v] for v in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad)) > 0.95
    assert sum(r["predicted"] == r[label] for r in rows) / len(rows) > 0.95


def test_held_out_languages(spark):
    folder = data_dir("sf0.1")
    rows = (queries.document_languages(spark, folder).filter("held_out")
            .join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect())
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97


def test_stems_are_found_without_trying_every_word():
    model = ToxicityModel({b"abcde*": 2.0, b"xy": 1.0}, -1.0)
    texts = [b"ABCDEfg xy", b"abcd", b"xyz", None]
    plain = [-1 + sum(model.weights.get(f, 0) for f in toxicity.features_of(set((t or b"").lower().split())))
             for t in texts]
    assert np.allclose(model.scores(texts), 1 / (1 + np.exp(-np.array(plain))))
