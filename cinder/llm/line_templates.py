"""Drop boilerplate lines that recur across documents with changing fields.

Lines go down a tree of fixed depth: first by their number of tokens, then
by their leading tokens, where a token with a digit counts as a variable
field.  A second tree takes the last tokens instead, for templates that
begin with a name.  Within a leaf a token that many lines have at its
position is constant and any other is a variable field; lines with the same
constants share a template.  Numbers and dates vary in any template, but
words vary in ordinary sentences too, so a field of words needs several
constants.  Licence notes, headers and footers become one template whatever
name or date they carry.

A template recurs if many different documents carry it next to text of their
own.  Each text counts once, however often it was copied, and a text whose
lines nearly all start or end like those of others, as in the edited copies of
one document, does not count.  So neither a block of boilerplate lines nor a
footer of a much copied document hides, and copied documents keep their lines.

Short lines also recur by chance, the more the larger the corpus, so the
number of texts that a template needs grows with the corpus, and the fewer
constant words it has the faster.  Speech and the lines of programs recur as
content: they are never boilerplate.

Everything runs as built-in DataFrame expressions.  Texts are shuffled only
if the leaves or documents concerned are too many to be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.llm.rows import col, free_name, stored
from cinder.operators.relational import checked_broadcast

LEADING_TOKENS = 4
# Different texts in which a template must occur, and that make a token constant.
LEAST_TEXTS = 10
# A template of n constant words must also occur in one of RARER ** (n + 1) documents.
RARER = 10
# Share of a text that must be its own for the text to count.
OWN_SHARE = 1 / 3
# Share of a template's texts that must count: a few copies are edited beyond recognition.
COUNTING_SHARE = 1 / 10
# Constant words that must vouch for each variable word.
CONSTANTS_PER_WORD = 3
# A text is a program if one line in this many ends like a statement or block.
PROGRAM_LINES = 4

FIELD = "<*>"
SPEECH = list('"“”„«»‘—–')
STATEMENT_END = r"[;{}][ \t\r]*(?:\n|$)"


def _masked(line: Column) -> Column:
    """A line with a field for every token that holds a digit."""
    # Scripts without blanks keep the words around a number.
    return F.when(line.rlike(r"\p{Nd}"), F.regexp_replace(line, r"(?<![!-~])[!-~]*\p{Nd}[!-~]*", FIELD)).otherwise(line)


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line that may be boilerplate, neither blank nor speech nor part
    of a program: its place (``doc_id, content, at``), itself (``line,
    line_hash, size, tokens``) and its leaf in either tree (``head, tail``)."""
    whole, line, tokens = col(text).cast("string"), F.col("line"), F.col("tokens")
    breaks = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit("")))
    lines = (docs.filter(F.regexp_count(whole, F.lit(STATEMENT_END)) * PROGRAM_LINES <= breaks)
             .select(col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("content"),
                     F.posexplode(F.split(whole, "\n")).alias("at", "line"))
             .withColumn("line", F.trim("line"))
             .filter((line != "") & ~F.substring(line, 1, 1).isin(SPEECH))
             .withColumn("size", F.length(line))
             .withColumn("tokens", F.col("size") - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1))
    # A word may vary in either half of a line; up to three tokens leave no room for one.
    depth = F.when(tokens <= 3, tokens).otherwise(F.least(F.lit(LEADING_TOKENS), F.floor(tokens / 2))).cast("int")
    sides = [F.xxhash64(F.lit(name), tokens, F.call_function("substring_index", _masked(line), F.lit(" "), count))
             .alias(name) for name, count in (("head", depth), ("tail", -depth))]
    return stored(lines.select("*", F.xxhash64(line).alias("line_hash"), *sides), "line_templates")


def recurring_templates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Lines that belong to a recurring template: ``line_hash`` (of the
    trimmed line), ``template`` and the number of ``texts`` that count for it."""
    return _recurring(_lines(docs, doc_id, text), docs.count(), least_texts)


def _recurring(lines: DataFrame, documents: int, least_texts: int) -> DataFrame:
    leaf = F.explode(F.array("head", "tail")).alias("leaf")
    # A leaf found in few texts holds no template: most lines end here.
    common = stored(lines.select(leaf, "content").distinct().groupBy("leaf").count()
                    .filter(F.col("count") >= least_texts).select("leaf"), "line_templates")
    held = stored(lines.select(leaf, "content", "line_hash", "line").join(checked_broadcast(common), "leaf", "left_semi")
                  .distinct(), "line_templates")
    for side in ("head", "tail"):
        lines = lines.join(checked_broadcast(common.select(F.col("leaf").alias(side), F.lit(1).alias(f"{side}s"))),
                           side, "left")
    # A leaf of a short line fixes few tokens, so one alone says little.
    shared = F.when(F.col("tokens") < 2 * LEADING_TOKENS, F.col("heads") + F.col("tails")).otherwise(
        F.coalesce("heads", "tails")).isNotNull()
    own = F.when(~shared, F.col("size")).otherwise(0)
    counting = (lines.groupBy("content").agg(F.sum(own).alias("own"), F.sum("size").alias("all"))
                .filter(F.col("own") >= F.col("all") * OWN_SHARE).select("content", F.lit(1).alias("counts")))

    distinct = held.groupBy("leaf", "line_hash").agg(F.count(F.lit(1)).alias("n"), F.first("line").alias("line"))
    tokens = distinct.select("leaf", "line_hash", "n", F.posexplode(F.split(_masked(F.col("line")), " "))
                             .alias("at", "token"))
    constant = (tokens.groupBy("leaf", "at", "token").agg(F.sum("n").alias("support"))
                .filter(F.col("support") >= least_texts).select("leaf", "at", "token", F.lit(1).alias("known")))
    varies = F.col("known").isNull() & ~F.contains("token", F.lit(FIELD))
    token = F.when(varies, F.lit(FIELD)).otherwise(F.col("token"))
    constants = F.size(F.filter(F.split(F.replace("template", F.lit(FIELD), F.lit("")), " "),
                                lambda t: t.rlike(r"\p{L}")))
    found = (tokens.join(constant, ["leaf", "at", "token"], "left")
             .groupBy("leaf", "line_hash")
             .agg(F.array_sort(F.collect_list(F.struct("at", token.alias("t")))).alias("ts"),
                  F.sum(varies.cast("int")).alias("words"))
             .select("leaf", "line_hash", "words", F.array_join("ts.t", " ").alias("template"))
             .withColumn("constants", constants)
             .filter(F.col("constants") >= F.greatest(F.lit(1), F.col("words") * CONSTANTS_PER_WORD)))
    found = stored(found.drop("words"), "line_templates")
    needed = F.greatest(F.lit(least_texts), F.lit(documents) / F.pow(F.lit(RARER), F.col("constants") + 1))
    recurring = (held.select("leaf", "line_hash", "content").join(found, ["leaf", "line_hash"])
                 .select(F.xxhash64("template").alias("key"), "constants", "content").distinct()
                 .join(counting, "content", "left").groupBy("key", "constants")
                 .agg(F.count("counts").alias("texts"), F.count(F.lit(1)).alias("all"))
                 .filter((F.col("texts") >= needed) & (F.col("texts") >= F.col("all") * COUNTING_SHARE)))
    return (found.withColumn("key", F.xxhash64("template")).join(recurring.select("key", "texts"), "key")
            .select("line_hash", "template", "texts").distinct())


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         least_texts: int = LEAST_TEXTS, into: str = "lines") -> DataFrame:
    """``docs`` without the lines of recurring templates, and a struct
    ``into`` of ``n_lines`` (before) and ``n_dropped``.

    Every row is returned; one that held nothing but such lines has an
    empty text, a null text stays null, and other lines keep their exact
    characters.  Lines without a constant word, such as rules and bare
    numbers, lines that open with a quotation mark or a dash, and texts that
    are programs are left alone.  Identical rows count as one document.
    """
    lines = _lines(docs, doc_id, text)
    found = stored(_recurring(lines, docs.count(), least_texts).select("line_hash").distinct(), "line_templates")
    gone = stored(
        lines.select("doc_id", "content", "at", "line_hash").join(checked_broadcast(found), "line_hash", "left_semi")
        .groupBy("doc_id", "content").agg(F.collect_set("at").alias("gone")), "line_templates")
    content, other, drop = (free_name(docs, n) for n in ("content", "other_id", "gone"))
    gone = gone.select(F.col("doc_id").alias(other), F.col("content").alias(content + "2"),
                       F.col("gone").alias(drop))
    joined = (docs.withColumn(content, F.xxhash64(col(text).cast("string")))
              .join(checked_broadcast(gone), col(doc_id).eqNullSafe(F.col(other))
                    & (F.col(content) == F.col(content + "2")), "left"))
    split = F.split(col(text), "\n")
    rest = F.array_join(F.filter(split, lambda _, i: ~F.array_contains(drop, i)), "\n")
    return joined.select(
        *[F.when(F.col(drop).isNull(), col(c)).otherwise(rest).alias(c) if c == text else col(c)
          for c in docs.columns],
        F.struct(F.when(col(text).isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
                 F.coalesce(F.size(drop), F.lit(0)).alias("n_dropped")).alias(into))
