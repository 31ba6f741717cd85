"""Word counts over lines: cumulative, windowed, per batch and scored.

The functions take a DataFrame of lines, bounded or streaming, and
return the aggregate plan; the streaming module decides how results
are emitted.  Counting is a plain ``groupBy().count()``, so partial
counts are combined map-side and a very frequent word never sends all
its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.functions.text import space_tokens
from cinder.operators.relational import checked_broadcast


def words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (``word``), with the ``keep`` columns alongside."""
    return lines.select(*keep, F.explode(space_tokens(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return words(lines, line_col).groupBy("word").count()


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(text: str) -> float:
    """Seconds in a duration such as ``'10 seconds'`` or ``'1 hour'``."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unsupported duration unit in {text!r}")
    return float(amount) * _UNIT_SECONDS[unit]


def check_window(size: str, slide: str | None) -> None:
    """Reject a slide longer than the window (rows would fall in no window)."""
    if slide is not None and duration_seconds(slide) > duration_seconds(size):
        raise ValueError(f"slide {slide!r} is longer than window {size!r}")


def windowed_word_count(lines: DataFrame, time_col: str, size: str, slide: str | None = None,
                        line_col: str = "line") -> DataFrame:
    """Counts per time window and word; tumbling unless ``slide`` is given."""
    check_window(size, slide)
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    tokens = lines.select(win.alias("w"), F.explode(space_tokens(F.col(line_col))).alias("word"))
    return (tokens.groupBy("w", "word").count()
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def interval_word_count(lines: DataFrame, time_col: str, seconds: int = 5,
                        line_col: str = "line") -> DataFrame:
    """Counts per word within each ``seconds``-long interval of ``time_col``
    aligned to the epoch (``batch_start``)."""
    start = F.window(time_col, f"{seconds} seconds").start
    tokens = lines.select(start.alias("batch_start"),
                          F.explode(space_tokens(F.col(line_col))).alias("word"))
    return tokens.groupBy("batch_start", "word").count()


def score_words(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join counts to a word-score lexicon (case-sensitive; unknown words vanish).

    A word listed with several distinct scores yields one row per score.
    The lexicon is a bounded table and is broadcast after a size check.
    """
    lex = checked_broadcast(lexicon.select("word", "score").distinct())
    return counts.join(lex, "word").withColumn(
        "sentiment", F.col("score") * F.col("count"))


def leaders(scored: DataFrame, k: int = 5, per: str = "batch_start") -> DataFrame:
    """Top ``k`` rows by sentiment in each ``per`` group, plus the number of
    distinct scored words in that group."""
    rank = F.row_number().over(Window.partitionBy(per).orderBy(
        F.desc("sentiment"), F.asc("word"), F.desc("score")))
    ranked = scored.select(per, "word", "sentiment", rank.alias("rank"))
    distinct_words = scored.groupBy(per).agg(F.count_distinct("word").alias("scored_words"))
    return (ranked.where(F.col("rank") <= k).join(distinct_words, per)
            .select(per, "rank", "word", "sentiment", "scored_words"))


def line_statistics(lines: DataFrame, group: str = "channel", line_col: str = "line") -> DataFrame:
    """Per group: lines, null lines, lines without tokens, tokens, distinct
    words and lines repeating an earlier line of the same group.

    Everything derives from one count per distinct (group, line) text, so
    the input is scanned once, a very common line is combined map-side,
    and words are split once per distinct line rather than once per row.
    Repeats are ``count - 1`` per distinct text, so no ordering is needed.
    """
    per_line = lines.groupBy(group, line_col).agg(F.count(F.lit(1)).alias("c"))
    toks = space_tokens(F.col(line_col))
    stats = per_line.groupBy(group).agg(
        F.sum("c").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col(line_col).isNull(), F.col("c"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(F.col(line_col).isNotNull() & (F.size(toks) == 0), F.col("c"))),
                   F.lit(0)).alias("n_empty"),
        F.coalesce(F.sum(F.size(toks) * F.col("c")), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col(line_col).isNotNull(), F.col("c") - 1)), F.lit(0))
        .alias("n_repeated_lines"))
    distinct_words = (words(per_line, line_col, keep=(group,)).distinct()
                      .groupBy(group).agg(F.count(F.lit(1)).alias("n_distinct_words")))
    return (stats.join(distinct_words, group, "left")
            .select(group, *[F.col(c).cast("bigint").alias(c) for c in
                             ("n_lines", "n_null", "n_empty", "n_tokens")],
                    F.coalesce("n_distinct_words", F.lit(0)).cast("bigint").alias("n_distinct_words"),
                    F.col("n_repeated_lines").cast("bigint").alias("n_repeated_lines")))
