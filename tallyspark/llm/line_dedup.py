"""Remove passages of several lines that repeat across the corpus, as chunks whose borders follow from their content.

A hash rolls over the hashes of each two neighbouring lines. How often it occurs in the corpus changes where a repeated
passage begins or ends, whatever stands around it, and there the text is cut. Chunks don't overlap, and the first of
equal chunks always stays, so each removed passage still stands whole somewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .quality_rules import let
from .storage import likely_among, stored

SPACE = " \t\n\x0b\x0c\r"
LEAST_CHARS = 60
ROW = ["doc_id", "body"]


def rolling_hashes(text: Column) -> Column:
    """(start, end, mark) for each line with words and the next such line; ``mark`` is a hash of the hashes of both.

    ``start`` and ``end`` are line numbers from 0. Blank lines between the two count by their number.
    """
    def pairs(hashes: Column, full: Column) -> Column:
        def pair(start: Column, k: Column) -> Column:
            end = F.get(full, k + 1)
            return F.struct(start.alias("start"), end.alias("end"),
                            F.xxhash64(F.get(hashes, start), F.get(hashes, end), end - start).alias("mark"))

        return F.transform(F.slice(full, 1, F.greatest(F.size(full) - 1, F.lit(0))), pair)

    def of_lines(lines: Column) -> Column:
        full = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.btrim(F.get(lines, i), F.lit(SPACE)) != "")
        return let(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: let(full, lambda f: pairs(hashes, f)))

    return let(F.split(text, "\n"), of_lines)


def chunk_borders(documents: DataFrame) -> DataFrame:
    """(doc_id, body, low, high): first and last line of each chunk of two lines or more that may stand elsewhere too.

    A chunk is a run of neighbouring lines whose rolling hash occurs equally often, and more than once. Where two runs
    meet in a line, it belongs to the more frequent one. ``body`` is a hash of the text.
    """
    pairs = stored(documents.select(*ROW, F.explode(rolling_hashes(F.col("text"))).alias("p")).select(*ROW, "p.*"), "line-hashes")
    marks = stored(pairs.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "line-marks")
    repeated = likely_among(pairs, marks, ["mark"]).join(marks, "mark").dropDuplicates([*ROW, "start"])
    lines = Window.partitionBy(*ROW).orderBy("start")
    before, after = F.lag(F.struct("end", "n")).over(lines), F.lead(F.struct("start", "n")).over(lines)
    beside = (repeated.withColumn("n_before", F.when(before["end"] == F.col("start"), before["n"]).otherwise(0))
              .withColumn("n_after", F.when(after["start"] == F.col("end"), after["n"]).otherwise(0)))
    runs = beside.withColumn("run", F.sum((F.col("n_before") != F.col("n")).cast("int")).over(lines))
    return (runs.groupBy(*ROW, "run")
            .agg(F.min(F.when(F.col("n_before") > F.col("n"), F.col("end")).otherwise(F.col("start"))).alias("low"),
                 F.max(F.when(F.col("n_after") > F.col("n"), F.col("start")).otherwise(F.col("end"))).alias("high"))
            .filter("low < high").drop("run"))


def repeated_chunks(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc_id, body, low, high) of each chunk that equals, byte by byte, a chunk before it by ``doc_id`` and line."""
    borders = stored(chunk_borders(documents), "chunk-borders")
    of_row = borders.groupBy(*ROW).agg(F.collect_list(F.struct("low", "high")).alias("borders"))
    passage = F.array_join(F.slice("lines", F.col("b.low") + 1, F.col("b.high") - F.col("b.low") + 1), "\n")
    chunks = stored(likely_among(documents.select(*ROW, "text"), borders, ROW).dropDuplicates(ROW).join(of_row.hint("merge"), ROW)
                    .select(*ROW, F.split("text", "\n").alias("lines"), F.explode("borders").alias("b"))
                    .select(*ROW, "b.*", passage.alias("passage")).filter(F.length("passage") >= least_chars)
                    .withColumn("digest", F.xxhash64("passage")), "line-chunks")
    place = F.struct("doc_id", "low", "body")
    firsts = stored(chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"),
                                                 F.min_by("passage", place).alias("kept")).filter("n > 1").drop("n"), "first-chunks")
    return (chunks.join(firsts, "digest").filter((place != F.col("first")) & (F.col("passage") == F.col("kept")))
            .select(*ROW, "low", "high"))


def remove_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without repeated passages, plus ``n_removed``, the number of lines taken out.

    A passage has two lines with words or more, and at least ``least_chars`` characters, so that closing lines of code
    stay. It goes if the same passage stands before it, and that one stays whole. Blank lines around a passage, single
    repeated lines, nulls and empty texts stay; a text of repeated passages only becomes empty. Rows that repeat an id
    and its text are treated alike: what stays in one stays in all. All columns stay, except that former columns
    ``n_removed``, ``body`` and ``_gone`` are replaced or left out.
    """
    columns = [c for c in documents.columns if c not in ("n_removed", "body", "_gone")]
    rows = documents.select(*columns, F.xxhash64("text").alias("body"))
    several = rows.select(*ROW, "text").filter(F.contains("text", F.lit("\n")))
    gone = (repeated_chunks(several, least_chars).groupBy(*ROW)
            .agg(F.flatten(F.collect_list(F.sequence("low", "high"))).alias("_gone")))

    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(places, lambda k: F.get(lines, k)), "\n")

    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rest))
    # The list of removed lines grows with the corpus, so it is never broadcast.
    return (rows.join(stored(gone, "removed-lines").hint("merge"), ROW, "left").withColumn("text", text)
            .select(*columns, F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("n_removed")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the passages of several lines that stand in an earlier one."""
    return remove_repeated_lines(read_table(spark, root, "documents"))
