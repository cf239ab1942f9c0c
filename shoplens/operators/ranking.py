"""Top-N per group and the printable leaderboard.

Top-N uses `row_number() <= n` over a window, which Spark plans as a
WindowGroupLimit: each task keeps only its local top n per group before the
shuffle, so a group with millions of candidates ships n rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed text of the leaderboard report: header label, item and count labels,
# and the closing rule of 28 '=' characters.
REPORT_HEADER = "时间："
REPORT_ITEM_LABEL = "商品ID="
REPORT_COUNT_LABEL = "浏览量="
REPORT_RULE = "=" * 28
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def top_n(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by `order_cols` (ranks without gaps)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def leaderboard(ranked: DataFrame, window_col: str = "window_end", rank_col: str = "rank",
                item_col: str = "item_id", count_col: str = "view_count") -> DataFrame:
    """One report text per window from already ranked top-N rows.

    Lines: the header and window end (UTC, yyyy-MM-dd HH:mm:ss.S), one
    'No<rank>: <item label><id> <count label><count>' per rank, then the rule.
    Each group holds at most n rows, so collecting it is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct(
        F.col(rank_col).alias("r"), F.col(item_col).alias("i"), F.col(count_col).alias("c"))))
    lines = F.transform(entries, lambda e: F.format_string(
        f"No%d: {REPORT_ITEM_LABEL}%d {REPORT_COUNT_LABEL}%d", e["r"], e["i"], e["c"]))
    grouped = ranked.groupBy(window_col).agg(lines.alias("_lines"))
    header = F.concat(F.lit(REPORT_HEADER), F.date_format(F.col(window_col), REPORT_TIME_FORMAT))
    report = F.array_join(
        F.concat(F.array(header), F.col("_lines"), F.array(F.lit(REPORT_RULE))), "\n")
    return grouped.select(window_col, report.alias("report"))
