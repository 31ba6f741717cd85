import math
import os

import pytest

from cinder.sources import files
from cinder.operators import invoices as inv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_readers(spark, scratch_dir):
    # Rows made up for the test: a header, a short row and a non-numeric age.
    p = os.path.join(scratch_dir, "people.csv")
    _write(p, "name,age\nAnn,41\nBob,forty\nCid\nDee,50\n")
    inferred = files.csv_scan(spark, p)
    assert dict(inferred.dtypes)["name"] == "string"
    strings = files.csv_scan_strings(spark, p)
    assert set(dict(strings.dtypes).values()) == {"string"}
    kept = files.csv_drop_malformed(spark, p, "name string, age int", header=True)
    assert sorted(r["name"] for r in kept.collect()) == ["Ann", "Dee"]


def test_csv_dates(spark, scratch_dir):
    p = os.path.join(scratch_dir, "days.csv")
    _write(p, "day,n\n2011-07-04,3\n2012-01-31,5\n")
    rows = files.csv_scan_dates(spark, p, "day date, n int").collect()
    assert [str(r["day"]) for r in rows] == ["2011-07-04", "2012-01-31"]


def test_lexicon_and_vectors(spark, scratch_dir):
    lex = os.path.join(scratch_dir, "lex.tsv")
    _write(lex, 'happy\t3\n"quoted"\t-1\ngood day\t2\n')
    rows = {r["word"]: r["score"] for r in files.lexicon_scan(spark, lex).collect()}
    assert rows == {"happy": 3.0, '"quoted"': -1.0, "good day": 2.0}
    vec = os.path.join(scratch_dir, "vec.txt")
    _write(vec, "1 2.5 3\n2.5E-1 Infinity 6\n1 null 3\n1 2f 3\n1 2  3\n\n")
    out = [tuple(r) for r in files.parse_vectors(spark.read.text(vec), 3).collect()]
    assert out == [(None, [1.0, 2.5, 3.0]), (None, [0.25, math.inf, 6.0]), ("number", None), ("number", None),
                   ("length", None), ("length", None)]


def test_parquet_write_refuses_to_overwrite(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    df = spark.range(5)
    files.parquet_write_new(df, path)
    with pytest.raises(Exception):
        files.parquet_write_new(spark.range(9), path)
    assert files.parquet_scan(spark, path).count() == 5
