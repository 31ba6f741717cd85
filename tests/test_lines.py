"""Lines and the keys beside them."""

from cinder.sources.lines import read_text, write_text


def test_values_come_back_whole_with_their_keys(spark, scratch_dir):
    values = ["plain", "", "two\nlines", "\n", "same", "same", "carriage\rreturn", "\r\n", "ends\n", "Ünï code", " \t "]
    rows = [(None if k == 5 else k, f"k{k % 7}", v) for k, v in enumerate(values * 30)]
    table = spark.createDataFrame(rows, "id int, name string, value string").repartition(5)
    write_text(table.filter("id is null or id % 2 = 0"), "value", ["id", "name"], f"{scratch_dir}/t", batch=0)
    for _ in range(2):  # a batch that is tried again replaces itself
        write_text(table.filter("id % 2 = 1"), "value", ["id", "name"], f"{scratch_dir}/t", batch=1)
    found = read_text(spark, f"{scratch_dir}/t")
    assert sorted(map(str, found.collect())) == sorted(map(str, table.collect()))


def test_files_read_in_several_blocks(spark, scratch_dir):
    table = spark.range(20_000).selectExpr("id", "concat('row ', id * id) AS value")
    write_text(table, "value", ["id"], f"{scratch_dir}/t")
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = read_text(spark, f"{scratch_dir}/t")
        assert found.count() == 20_000 and found.exceptAll(table).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)


def test_an_empty_table(spark, scratch_dir):
    write_text(spark.createDataFrame([], "id int, value string"), "value", ["id"], f"{scratch_dir}/t")
    assert read_text(spark, f"{scratch_dir}/t").count() == 0
