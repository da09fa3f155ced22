"""Cleaning, labelling and the in/out/total campaign split.

Deal metrics become the report in four steps: delete search-page rows that
carry a campaign, label missing campaigns in the reported months, drop
deal-days that no real campaign touched, and split each measure into the
row's own value ("in"), the deal-day total and the rest ("out").

All per deal-day work is one window over ``(log_date, content_name)``.  It
runs on aggregated metrics, so a partition holds one deal-day's distinct
header x campaign x category rows - bounded by how many campaigns exist, not
by traffic - and one exchange serves labelling, filtering and the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.functions.expressions import deleted_where, in_months
from dealscope.operators.metrics import METRIC_COLUMNS, METRIC_KEYS
from dealscope.sources.schemas import MEASURES, MONEY_COLUMNS, SUMMED_MONEY

DEAL_DAY = ("log_date", "content_name")
REPORT_KEYS = ("page_campaign", "content_name", "category", "log_date", "browse_header")
REPORT_COLUMNS = REPORT_KEYS + tuple(
    c for m in MEASURES for c in (f"in_campaign_{m}", f"out_campaign_{m}", f"total_{m}")
)
LABELLED_COLUMNS = METRIC_COLUMNS + ("page_campaign_count",)
TOTAL_COLUMNS = DEAL_DAY + tuple(f"total_{m}" for m in MEASURES)


def deal_day_window():
    return Window.partitionBy(*DEAL_DAY)


def _is_search_anomaly(config: ReportConfig):
    return (F.col("browse_header") == F.lit(config.search_header)) & F.col("page_campaign").isNotNull()


def drop_search_anomalies(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Delete rows from search pages that carry a campaign; a NULL header is kept."""
    return df.where(deleted_where(_is_search_anomaly(config)))


def search_anomalies(df: DataFrame, config: ReportConfig) -> DataFrame:
    """The rows that :func:`drop_search_anomalies` deletes."""
    return df.where(F.coalesce(_is_search_anomaly(config), F.lit(False)))


def fill_no_campaign(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Label a missing campaign in the reported months; other months keep NULL."""
    fill = in_months("log_date", config.months) & F.col("page_campaign").isNull()
    return df.withColumn("page_campaign", F.when(fill, F.lit(config.label)).otherwise(F.col("page_campaign")))


def month_scope(df: DataFrame, config: ReportConfig, day_col: str = "log_date") -> DataFrame:
    """Rows in the reported months of any year."""
    return df.where(in_months(day_col, config.months))


def with_campaign_count(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Add ``page_campaign_count``: distinct campaigns of the row's deal-day.

    NULL outside the reported months and for rows with a NULL day or deal,
    which an update-join on the deal-day would leave unmatched.
    """
    w, missing = deal_day_window(), F.col("page_campaign").isNull()
    place = F.dense_rank().over(w.orderBy("page_campaign"))  # a missing campaign takes the first place
    df = df.withColumn("_place", F.when(~missing, place))
    distinct_campaigns = F.coalesce(F.max("_place").over(w) - F.max(missing.cast("int")).over(w), F.lit(0))
    counted = in_months("log_date", config.months) & F.col("log_date").isNotNull() & F.col("content_name").isNotNull()
    return df.withColumn("page_campaign_count", F.when(counted, distinct_campaigns).cast("int")).drop("_place")


def drop_uncampaigned(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Delete rows whose deal-day has the label as its only campaign."""
    only_label = (F.col("page_campaign_count") == 1) & (F.col("page_campaign") == F.lit(config.label))
    return df.where(deleted_where(only_label))


def clean_and_label(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """Search anomalies removed, then missing campaigns labelled (that order matters)."""
    return metrics.transform(drop_search_anomalies, config).transform(fill_no_campaign, config)


def labelled_metrics(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """Deal metrics cleaned, labelled, counted and stripped of uncampaigned deal-days."""
    return (
        clean_and_label(metrics, config)
        .transform(with_campaign_count, config)
        .transform(drop_uncampaigned, config)
        .select(*LABELLED_COLUMNS)
    )


def with_deal_day_totals(df: DataFrame) -> DataFrame:
    """Add ``total_<m>``: the sum of each measure over the row's deal-day (NULL if all NULL)."""
    w = deal_day_window()
    totals = {}
    for m in MEASURES:
        total = F.sum(m).over(w)
        totals[f"total_{m}"] = total.cast(SUMMED_MONEY) if m in MONEY_COLUMNS else total
    return df.withColumns(totals)


def split_in_out(df: DataFrame) -> DataFrame:
    """Report columns from rows carrying ``total_<m>``: in = own value, out = total - in."""
    cols = [F.col(k) for k in REPORT_KEYS]
    for m in MEASURES:
        dtype = SUMMED_MONEY if m in MONEY_COLUMNS else "bigint"
        cols += [
            F.col(m).cast(dtype).alias(f"in_campaign_{m}"),
            (F.col(f"total_{m}") - F.col(m)).cast(dtype).alias(f"out_campaign_{m}"),
            F.col(f"total_{m}").cast(dtype).alias(f"total_{m}"),
        ]
    return df.select(*cols)


def repair_out_money(df: DataFrame) -> DataFrame:
    """Where other rows of the deal-day have orders but out-money is NULL, use the total."""
    other_orders = F.col("out_campaign_orders").isNotNull() & (F.col("out_campaign_orders") != 0)
    return df.withColumns(
        {
            f"out_campaign_{m}": F.when(
                other_orders & F.col(f"out_campaign_{m}").isNull(), F.col(f"total_{m}")
            ).otherwise(F.col(f"out_campaign_{m}"))
            for m in MONEY_COLUMNS
        }
    )


def reported_rows(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """Labelled rows of the reported months with their deal-day totals.

    Equivalent to labelling, counting campaigns and deleting uncampaigned
    deal-days: a deal-day survives exactly when some row carries a campaign
    other than the label, and the deletion removes whole deal-days, so the
    totals over the kept rows equal the totals over the deal-day.  One window
    computes both.
    """
    w = deal_day_window()
    real = F.max((F.col("page_campaign") != F.lit(config.label)).cast("int")).over(w)
    rows = month_scope(clean_and_label(metrics, config), config)
    rows = with_deal_day_totals(rows.withColumn("_has_real_campaign", real))
    return rows.where(F.col("_has_real_campaign") == 1).drop("_has_real_campaign")


def in_out_split(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """The in/out/total split before out-money is repaired."""
    return split_in_out(reported_rows(metrics, config)).select(*REPORT_COLUMNS)


def campaign_report(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """The 23-column in/out/total campaign report from deal metrics."""
    return repair_out_money(in_out_split(metrics, config)).select(*REPORT_COLUMNS)


def deal_day_totals(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """One row per reported deal-day with the total of each measure."""
    rows = month_scope(clean_and_label(metrics, config), config)
    return rows.groupBy(*DEAL_DAY).agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("orders").alias("total_orders"),
        *[F.sum(m).cast(SUMMED_MONEY).alias(f"total_{m}") for m in MONEY_COLUMNS],
        F.max(F.col("page_campaign") != F.lit(config.label)).alias("_has_real_campaign"),
    ).where("_has_real_campaign").select(*TOTAL_COLUMNS)


def campaign_counts(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """Distinct campaigns per deal-day after cleaning and labelling (label included)."""
    rows = month_scope(clean_and_label(metrics, config), config)
    return rows.groupBy(*DEAL_DAY).agg(F.count_distinct("page_campaign").cast("int").alias("campaigns"))


def uncampaigned_deal_days(metrics: DataFrame, config: ReportConfig) -> DataFrame:
    """Deal-days whose only campaign after labelling is the label, with their size."""
    rows = month_scope(clean_and_label(metrics, config), config)
    return (
        rows.groupBy(*DEAL_DAY)
        .agg(
            F.max((F.col("page_campaign") != F.lit(config.label)).cast("int")).alias("_real"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("impressions").alias("impressions"),
            F.sum("orders").alias("orders"),
        )
        .where(F.col("_real") == 0)
        .select(*DEAL_DAY, "rows", "impressions", "orders")
    )


__all__ = [
    "METRIC_KEYS",
    "REPORT_COLUMNS",
    "campaign_counts",
    "campaign_report",
    "deal_day_totals",
    "drop_search_anomalies",
    "drop_uncampaigned",
    "fill_no_campaign",
    "in_out_split",
    "labelled_metrics",
    "month_scope",
    "repair_out_money",
    "reported_rows",
    "search_anomalies",
    "split_in_out",
    "uncampaigned_deal_days",
    "with_campaign_count",
    "with_deal_day_totals",
]
