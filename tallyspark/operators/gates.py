"""Gates reduce findings to ratios and verdicts; rollups give per-group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio_verdict(source: Column, misaligned: Column, limits: Sequence[Column]) -> tuple[Column, Column]:
    """``100 * misaligned / source`` (null for an empty source) and its verdict.

    The verdict is ``no_data`` for an empty source, ``fail`` when the ratio
    exceeds 1 or any count in ``limits`` exceeds 500, else ``pass``.
    """
    ratio = F.when(source > 0, F.lit(100.0) * misaligned / source)
    over = F.lit(False)
    for c in limits:
        over = over | (c > 500)
    verdict = F.when(source == 0, "no_data").when((ratio > 1) | over, "fail").otherwise("pass")
    return ratio.cast("double"), verdict


def rollup_counts(findings: DataFrame, by: Sequence[str], count_name: str = "keys") -> DataFrame:
    """Counts per group with subtotals and a grand total; ``level`` is Spark's grouping id.

    For two grouping columns the levels are 0 (detail), 1 (first-column
    totals) and 3 (grand total); a null in a detail row is a real group.
    """
    return (findings.rollup(*by)
            .agg(F.count(F.lit(1)).alias(count_name), F.grouping_id(*by).alias("level"))
            .withColumn("level", F.col("level").cast("int")))
