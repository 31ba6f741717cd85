import datetime as dt

from cinder.plans import people, text_files

# Names and cities made up to hold everything that a text file could lose.
ODD_TEXTS = [None, "", " both ", 'say "hi", now', "back\\slash\\", '\\"', "two\nlines", "cut\r\nhere", "é☃", '""', "#no", "\t"]


def test_odd_texts_survive_and_bad_dates_are_skipped(spark, scratch_dir):
    rows = [(i, t, t, "2024-02-29") for i, t in enumerate(ODD_TEXTS)] + [(98, "x", "y", None)]
    bad = [(99, "x", "y", "unknown"), (97, "x", "y", "2023-02-29")]
    (spark.createDataFrame(rows + bad, "userid bigint, name string, city string, signup_date string")
     .write.options(**text_files.TEXT_OPTIONS).csv(f"{scratch_dir}/shoppers"))
    loaded = text_files.shoppers_csv_load(spark, f"{scratch_dir}/shoppers")
    assert loaded.count() == len(rows)
    day = lambda d: d and dt.date.fromisoformat(d)
    assert sorted(map(tuple, loaded.collect())) == [(i, n, c, day(d)) for i, n, c, d in sorted(rows)]


def test_types_follow_from_all_values(spark, scratch_dir):
    lines = ["a,b,c,d,e,f", "1,1,1,2024-01-31,,1", "2,3000000000,x,2024-02-29,,", "3,,2,,,2.5"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch_dir}/t")
    found = {r["column"]: (r["type"], r["n_values"]) for r in text_files.csv_found_types(spark, f"{scratch_dir}/t").collect()}
    assert found == {"a": ("int", 3), "b": ("bigint", 2), "c": ("string", 3), "d": ("date", 2), "e": ("string", 0),
                     "f": ("double", 2)}


def test_people_ledger_goes_on_with_new_files(spark, scratch_dir):
    def drop(*rows):
        (spark.createDataFrame(rows, "file_name string, value string").coalesce(1)
         .write.mode("append").partitionBy("file_name").text(f"{scratch_dir}/in"))

    def ledger():
        return {tuple(r) for r in people.file_ledger(spark, f"{scratch_dir}/in", f"{scratch_dir}/work").collect()}

    drop(("a", "name;age"), ("a", "Ada; 41"), ("a", ""), ("b", '"Bo";x'))
    assert ledger() == {("a", 3, 1, 2, 41), ("b", 1, 0, 1, None)}
    drop(("a", "Cy;50"), ("a", "Cy;50;1"))
    assert ledger() == {("a", 5, 2, 3, 50), ("b", 1, 0, 1, None)}
    assert spark.read.parquet(f"{scratch_dir}/work/quarantine").count() == 4
