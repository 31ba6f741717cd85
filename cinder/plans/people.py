"""People-file jobs: ``name;age`` lines dropped into a folder as files.

The streaming jobs watch a drop folder whose files hold the lines of
dropped files (``file_name, line_no, line``); a file is read once, when
it appears, so lines appended to it later are never seen.  The batch job
reads every line of the ``people_files`` table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.session import run_folder
from cinder.sources.tables import read_table
from cinder.streaming import people as ppl
from cinder.streaming import results, runner
from cinder.streaming.relay import lines_as_records

# Declared layout of the files in a drop folder.
DROPPED_LINES_SCHEMA = "file_name string, line_no int, line string"


def dropped_lines(spark: SparkSession, drop_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a drop folder with the declared layout."""
    reader = spark.readStream.schema(DROPPED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(drop_dir)


def people_drop_malformed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every people line that fits ``name;age``; the rest are skipped."""
    lines = read_table(spark, sf_dir, "people_files")
    return (ppl.parse_people(lines).where("fits")
            .select("file_name", "line_no", "name", "age"))


def mean_age_stream(spark: SparkSession, drop_dir: str, checkpoint_dir: str | None = None,
                    min_age: int = 40) -> DataFrame:
    """Running mean age and count per name over ages above ``min_age``.

    Lines that do not fit go to a quarantine table through a second query
    on the same source.  Passing the same ``checkpoint_dir`` again resumes
    where the previous run stopped.
    """
    run = checkpoint_dir or run_folder(spark, "mean_age_stream")
    people = ppl.parse_people(dropped_lines(spark, drop_dir))
    totals = results.start_result(ppl.mean_age_by_name(people, min_age), ["name"], f"{run}/result",
                                  f"{run}/checkpoint/result")
    rejects = runner.start_files(people.where(~F.col("fits")).select("file_name", "line_no", "line"),
                                 f"{run}/quarantine", f"{run}/checkpoint/quarantine")
    runner.drain(totals, rejects)
    return ppl.with_mean_age(results.current_result(spark, f"{run}/result"))


def mean_age_stream_sql(spark: SparkSession, drop_dir: str,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """The same running mean stated as SQL over a temporary view of the stream."""
    run = checkpoint_dir or run_folder(spark, "mean_age_stream_sql")
    view = f"people_{uuid.uuid4().hex[:12]}"
    ppl.parse_people(dropped_lines(spark, drop_dir)).createOrReplaceTempView(view)
    totals = spark.sql(ppl.MEAN_AGE_SQL.format(people=view))
    runner.drain(results.start_result(totals, ["name"], f"{run}/result", f"{run}/checkpoint"))
    return ppl.with_mean_age(results.current_result(spark, f"{run}/result"))


def older_than_stream(spark: SparkSession, drop_dir: str, checkpoint_dir: str | None = None,
                      min_age: int = 40) -> DataFrame:
    """Stateless stream of fitting lines above ``min_age``, appended to files."""
    run = checkpoint_dir or run_folder(spark, "older_than_stream")
    rows = ppl.older_than(ppl.parse_people(dropped_lines(spark, drop_dir)), min_age)
    q = runner.start_files(rows.select("file_name", "line_no", "name", "age"),
                           f"{run}/result", f"{run}/checkpoint")
    runner.drain(q)
    return spark.read.parquet(f"{run}/result")


def publish_lines(spark: SparkSession, drop_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Publish every visible line as a keyless record to a sink topic."""
    run = checkpoint_dir or run_folder(spark, "publish_lines")
    records = lines_as_records(dropped_lines(spark, drop_dir), keep=("file_name", "line_no"))
    runner.drain(runner.start_files(records, f"{run}/topic", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/topic").select(
        "file_name", "line_no", F.col("value").cast("string").alias("value"))


def file_ledger(spark: SparkSession, drop_dir: str, work_dir: str | None = None) -> DataFrame:
    """Good and bad lines of every people file, counted as files arrive.

    ``drop_dir`` holds text files of ``name;age`` lines in one folder
    ``file_name=...`` per people file; lines appended later come as further
    files there.  Bad lines go to a quarantine table.  A later call with the
    same ``work_dir`` reads only files that are new.
    """
    run = work_dir or run_folder(spark, "file_ledger")
    lines = (spark.readStream.schema("value string, file_name string").option("lineSep", "\n").text(drop_dir))
    people = ppl.parse_people(lines, "value")
    counts = people.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("fits").alias("n_good"), F.count_if(~F.col("fits")).alias("n_bad"),
        F.max(F.when(F.col("fits"), F.col("age"))).alias("max_age"))
    bad = people.where(~F.col("fits")).select("file_name", "value")
    runner.drain(results.start_result(counts, ["file_name"], f"{run}/result", f"{run}/checkpoint/result"),
                 runner.start_files(bad, f"{run}/quarantine", f"{run}/checkpoint/quarantine"))
    return results.current_result(spark, f"{run}/result")


PARSED_PEOPLE_SQL = """
WITH p AS (
  SELECT *, string_split(line, ';') AS parts FROM people_files
), q AS (
  SELECT file_name, line_no, file_time, line, len(parts) AS n_parts, trim(parts[1], ' ') AS name,
         CASE WHEN regexp_full_match(trim(parts[2], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(parts[2], ' ') AS INTEGER) END AS age
  FROM p
), fit AS (
  SELECT *, line IS NOT NULL AND n_parts = 2 AND length(name) > 0 AND age IS NOT NULL AS fits
  FROM q
), visible AS (
  SELECT * FROM fit
  WHERE file_time = (SELECT min(file_time) FROM people_files f WHERE f.file_name = fit.file_name)
)
"""

PEOPLE_DROP_MALFORMED_SQL = PARSED_PEOPLE_SQL + """
SELECT file_name, line_no, name, age FROM fit WHERE fits
"""
