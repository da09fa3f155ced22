"""Data-quality diagnostics of the source tables.

Each diagnostic explains a rule that silently changes the report: rows that
drop out (unknown permalinks, uncategorised deals, unattributed orders),
rows that count twice (multi-campaign pages, multi-category deals, restated
orders) and dirt in the sources (repeats, spelling variants, late loads).
All are grouped aggregations or anti-joins over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.config import ReportConfig
from dealscope.functions.expressions import MICROS_PER_HOUR, campaign_normal_form, in_range, utc_day_start_micros
from dealscope.operators.attribution import ORDER_VIEW_COLUMNS, ordered_deal_views
from dealscope.sources.catalog import Sources
from dealscope.sources.schemas import DAY_COLUMNS, FEEDS


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def unattributed_orders(ordered_views: DataFrame, details: DataFrame) -> DataFrame:
    """Ordered deal views that credit no impression detail (same page, day and order)."""
    credited = details.where(F.col("order_id").isNotNull()).select(
        F.col("page_id").alias("parent_page_view_id"), F.col("log_date").alias("event_date"), "order_id"
    )
    return ordered_views.join(credited, ["parent_page_view_id", "event_date", "order_id"], "left_anti").select(
        *ORDER_VIEW_COLUMNS
    )


def mixed_bot_pages(clicks: DataFrame) -> DataFrame:
    """Page views with both a human and a bot row on the same day."""
    return (
        clicks.groupBy("page_view_id", "event_date")
        .agg(_count_if(F.col("bot_ind") == 0).alias("human_rows"), _count_if(F.col("bot_ind") == 1).alias("bot_rows"))
        .where((F.col("human_rows") > 0) & (F.col("bot_rows") > 0))
    )


def multi_campaign_pages(clicks: DataFrame) -> DataFrame:
    """Human page views carrying two or more campaigns, each credited in full."""
    human = clicks.where((F.col("bot_ind") == 0) & F.col("page_campaign").isNotNull())
    return (
        human.groupBy("page_view_id", "event_date")
        .agg(F.array_sort(F.collect_set("page_campaign")).alias("campaigns"))
        .where(F.size("campaigns") >= 2)
    )


def multi_type_pages(current: DataFrame, archive: DataFrame, config: ReportConfig) -> DataFrame:
    """Page views recorded with two or more (page type, header) pairs on one day."""
    cols = ["page_view_id", "event_date", "page_type_name", "browse_header"]
    pages = current.where(F.col("event_date") >= F.lit(config.cutover)).select(*cols).unionByName(
        archive.where(F.col("event_date") < F.lit(config.cutover)).select(*cols)
    )
    return (
        pages.groupBy("page_view_id", "event_date")
        .agg(F.count_distinct(F.struct("page_type_name", "browse_header")).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def era_conflicts(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Page views present in both page tables, with their row counts in each."""
    cur = current.groupBy("page_view_id").agg(F.count(F.lit(1)).alias("current_rows"))
    old = archive.groupBy("page_view_id").agg(F.count(F.lit(1)).alias("archive_rows"))
    return cur.join(old, "page_view_id", "inner")


def campaign_spelling_variants(clicks: DataFrame) -> DataFrame:
    """Campaign spellings that differ only in case, surrounding blanks or separator."""
    named = clicks.where(F.col("page_campaign").isNotNull()).select(
        campaign_normal_form("page_campaign").alias("normal_form"), "page_campaign"
    )
    return (
        named.groupBy("normal_form")
        .agg(F.array_sort(F.collect_set("page_campaign")).alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("variants") >= 2)
    )


def bot_traffic_daily(clicks: DataFrame) -> DataFrame:
    """Daily human, bot and unflagged row counts with distinct human page views."""
    human = F.col("bot_ind") == 0
    return clicks.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(human).alias("human_rows"),
        _count_if(F.col("bot_ind") == 1).alias("bot_rows"),
        _count_if(F.col("bot_ind").isNull() | ~F.col("bot_ind").isin(0, 1)).alias("unknown_rows"),
        F.count_distinct(F.when(human, F.col("page_view_id"))).alias("human_page_views"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of one table, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count(c).alias(f"_n_{c}"), F.count_distinct(c).alias(f"_d_{c}")]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"_n_{c}")).alias("nulls"),
            F.col(f"_d_{c}").alias("distinct_values"),
        )
        for c in df.columns
    ]
    return stats.select(
        F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")
    ).select("table_name", "e.column_name", "rows", "e.nulls", "e.distinct_values")


def source_profile(sources: Sources) -> DataFrame:
    """Column profile of all eight source tables."""
    out = None
    for name, df in sources.items():
        prof = column_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def repeat_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and repeats of one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0).cast("long")) - F.col("distinct_rows")).alias("repeated"),
    )


def repeated_rows(sources: Sources) -> DataFrame:
    """Exact repeats per source table."""
    out = None
    for name, df in sources.items():
        part = repeat_count(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def unknown_permalinks(widgets: DataFrame, deals: DataFrame, config: ReportConfig) -> DataFrame:
    """Deal impressions whose permalink is not in the catalog, per permalink."""
    shown = widgets.where((F.col("content_type") == F.lit(config.content_type)) & in_range("log_date", config.start, config.end))
    unknown = shown.join(deals.select(F.col("permalink").alias("content_name")), "content_name", "left_anti")
    return unknown.groupBy("content_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_id").alias("pages"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
    )


def uncategorized_deals(deals: DataFrame, attributes: DataFrame) -> DataFrame:
    """Catalog deals without any attribute row."""
    return deals.join(attributes.select("deal_key"), "deal_key", "left_anti").select("deal_key", "permalink")


def multi_category_deals(attributes: DataFrame) -> DataFrame:
    """Deals with two or more distinct categories."""
    return (
        attributes.groupBy("deal_key")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"), F.count(F.lit(1)).alias("attribute_rows"))
        .where(F.size("categories") >= 2)
    )


def ambiguous_permalinks(deals: DataFrame) -> DataFrame:
    """Permalinks held by two or more deal keys."""
    return (
        deals.groupBy("permalink")
        .agg(F.array_sort(F.collect_set("deal_key")).alias("deal_keys"))
        .where(F.size("deal_keys") >= 2)
    )


def orders_without_financials(views: DataFrame, financials: DataFrame, config: ReportConfig) -> DataFrame:
    """Ordered deal views whose order has no financial row, per order."""
    ordered = ordered_deal_views(views, config, distinct=False)
    missing = ordered.join(financials.select("order_id"), "order_id", "left_anti")
    return missing.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deal_views"), F.min("event_date").alias("first_date")
    )


def restated_orders(financials: DataFrame) -> DataFrame:
    """Orders with two or more differing financial rows."""
    versions = financials.groupBy(*financials.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def late_days(feed: DataFrame, table_name: str, day_col: str, close_hours: float) -> DataFrame:
    """Event days of one feed that received rows after the day's load closed."""
    close = utc_day_start_micros(day_col) + F.lit(int(close_hours * MICROS_PER_HOUR))
    late = feed.where(F.col(day_col).isNotNull() & (F.unix_micros("loaded_at") > close))
    return late.groupBy(F.col(day_col).alias("event_day")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("loaded_at").alias("last_loaded_at")
    ).select(F.lit(table_name).alias("table_name"), "event_day", "late_rows", "last_loaded_at")


def late_days_to_reload(sources: Sources, close_hours: float = 30.0) -> DataFrame:
    """Days per feed that got rows later than ``close_hours`` after their UTC midnight."""
    out = None
    for name in FEEDS:
        part = late_days(getattr(sources, name), name, DAY_COLUMNS[name], close_hours)
        out = part if out is None else out.unionByName(part)
    return out


QUARANTINE_KEYS: dict[str, tuple[str, ...]] = {
    "clickstream": ("page_view_id", "event_date"),
    "page_views": ("page_view_id", "event_date"),
    "page_views_archive": ("page_view_id", "event_date"),
    "widget_contents": ("log_date", "content_name", "page_id"),
    "deal_views": ("deal_key", "event_date"),
    "order_financials": ("order_id",),
}


def usable_condition(table_name: str) -> F.Column:
    """True when none of the table's join or partition columns is NULL."""
    cond = F.lit(True)
    for c in QUARANTINE_KEYS[table_name]:
        cond = cond & F.col(c).isNotNull()
    return cond


def quarantine_null_keys(sources: Sources, kept_dir: str, quarantine_dir: str) -> DataFrame:
    """Split each fact source into usable rows and a quarantine of rows with NULL keys.

    Writes ``<kept_dir>/<table>`` and ``<quarantine_dir>/<table>`` with the
    source schema, then counts what was written.
    """
    spark = sources.clickstream.sparkSession
    rows = []
    for name in QUARANTINE_KEYS:
        df = getattr(sources, name)
        ok = usable_condition(name)
        df.where(ok).write.mode("overwrite").parquet(f"{kept_dir}/{name}")
        df.where(~ok).write.mode("overwrite").parquet(f"{quarantine_dir}/{name}")
        kept = spark.read.schema(df.schema).parquet(f"{kept_dir}/{name}")
        bad = spark.read.schema(df.schema).parquet(f"{quarantine_dir}/{name}")
        flagged = kept.select(F.lit(1).alias("k"), F.lit(0).alias("q")).unionByName(
            bad.select(F.lit(0).alias("k"), F.lit(1).alias("q"))
        )
        counts = flagged.agg(
            F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("kept"),
            F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("quarantined"),
        )
        rows.append(counts.select(F.lit(name).alias("table_name"), "kept", "quarantined"))
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out.select("table_name", (F.col("kept") + F.col("quarantined")).alias("rows"), "kept", "quarantined")

