"""Daily counts of opened and closed cases, and the running backlog, per team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from chunkyard.functions.rows import column
from chunkyard.functions.times import seconds_between


def daily_backlog(
    cases: DataFrame, team_col: str, opened: Column, closed: Column
) -> DataFrame:
    """Compute case counts, backlog and mean time to close per team and ``report_date``.

    Only dates with activity are returned. Cases with a null ``opened`` time are excluded, and cases
    with ``closed`` before ``opened`` stay open. The running ``backlog`` is computed over daily
    aggregates rather than individual cases, so large teams do not skew the window.
    """
    case_times = cases.select(
        column(team_col), opened.alias("_opened"), closed.alias("_closed")
    )
    opened = col("_opened")
    closed = col("_closed")

    def build_event(timestamp: Column, seconds: Column) -> Column:
        return struct(
            timestamp.cast("date").alias("report_date"), seconds.alias("_seconds")
        )

    events = array(
        when(opened.isNotNull(), build_event(opened, lit(None))),
        when(closed >= opened, build_event(closed, seconds_between(opened, closed))),
    )
    daily_df = case_times.select(column(team_col), inline(array_compact(events)))
    daily_df = daily_df.groupBy(column(team_col), "report_date").agg(
        count_if(isnull("_seconds")).alias("opened_count"),
        count("_seconds").alias("closed_count"),
        avg("_seconds").alias("mean_close_seconds"),
    )
    window = Window.partitionBy(column(team_col)).orderBy("report_date")
    backlog = (
        F.sum(col("opened_count") - col("closed_count")).over(window).alias("backlog")
    )
    report_cols = ["report_date", "opened_count", "closed_count"]
    return daily_df.select(
        column(team_col), *report_cols, backlog, "mean_close_seconds"
    )
