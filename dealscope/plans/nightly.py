"""The campaign report kept up to date night by night, without days whose feeds are incomplete."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.config import DEFAULT_CONFIG, ReportConfig
from dealscope.operators import audit, report
from dealscope.operators.attribution import spread
from dealscope.plans.audit import FEED_COMPLETENESS_SQL
from dealscope.plans.loads import IncrementalDealMetrics, report_schema
from dealscope.plans.pipeline import CAMPAIGN_REPORT_SQL, sources
from dealscope.sources.catalog import Sources
from dealscope.sources.runs import RunTable
from dealscope.sources.schemas import FEEDS
from dealscope.sources.tables import scratch_dir


class UnbalancedReport(ValueError):
    """Impressions inside the campaigns of a deal-day don't add up to its total."""


@dataclass
class Night:
    """What a run did: days published anew or again, days withdrawn, and days held back with their incomplete feeds."""

    published: list[dt.date] = field(default_factory=list)
    withdrawn: list[dt.date] = field(default_factory=list)
    held_back: dict[dt.date, list[str]] = field(default_factory=dict)


class NightlyReport:
    """A published campaign report and the deal metrics it is computed from, under one folder.

    A run first brings the metrics up to date, which redoes only the days that new or
    changed rows touch.  Of these it publishes the days whose feeds are all complete,
    and it withdraws published days that no longer are.  The new days are written and
    checked before a single record puts them in place, so a run that fails leaves the
    published report as it was, and the next one makes up for it.
    """

    def __init__(self, sources: Sources, folder: str, config: ReportConfig = DEFAULT_CONFIG):
        self.sources, self.config = sources, config
        self.spark = sources.clickstream.sparkSession
        self.metrics = IncrementalDealMetrics(sources, f"{folder}/metrics", config)
        self.published = RunTable(self.spark, f"{folder}/report", report_schema(self.spark))

    def _incomplete(self, until: dt.datetime | None) -> dict[dt.date, list[str]]:
        loaded = self.sources
        if until is not None:
            rows = {name: getattr(loaded, name).where(F.col("loaded_at") <= F.lit(until)) for name in FEEDS}
            loaded = loaded.replace(**rows)
        found = audit.feed_completeness(loaded, self.config).where("NOT coalesce(complete, true)")
        days = found.groupBy("event_day").agg(F.array_sort(F.collect_set("table_name")).alias("feeds"))
        return {row.event_day: row.feeds for row in days.collect()}

    def run(self, until: dt.datetime | None = None) -> Night:
        """Take in the rows loaded up to ``until`` (by default all) and publish what became complete or changed."""
        self.metrics.run(until)
        metrics, before = self.metrics.metrics, self.published.runs()
        seen, waiting = (before[-1].source, before[-1].withheld) if before else (0, [])
        redone = {day for run in metrics.runs() if run.number > seen for day in run.parts}
        held = self._incomplete(until)
        shown = {row.log_date for row in self.table().select("log_date").distinct().collect()}
        publish = sorted(set(map(dt.date.fromisoformat, redone.union(waiting))) - held.keys())
        withdraw = sorted(shown & held.keys())
        if publish or withdraw:
            run, rows = self.published.new_run(), spread(metrics.read(publish), self.sources.partitions, "content_name")
            self._check(self.published.prepare(report.campaign_report(rows, self.config), run))
            self.published.add(
                None, publish + withdraw, replaces=self.published.last(), run=run,
                source=metrics.last(), withheld=held,
            )
        return Night(publish, withdraw, held)

    def _check(self, rows: DataFrame) -> None:
        total = rows.groupBy("log_date", "content_name").agg(
            F.sum("in_campaign_impressions").alias("inside"), F.min("total_impressions").alias("least"),
            F.max("total_impressions").alias("most"),
        )
        wrong = total.where("inside <> least OR inside <> most").first()
        if wrong:
            raise UnbalancedReport(f"{wrong.content_name} on {wrong.log_date}: {wrong.inside} of {wrong.most} impressions")

    def table(self) -> DataFrame:
        """The published report."""
        return self.published.read()


def nightly_dashboard_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published report after two nights: one in the spring, and one that sees every row."""
    job = NightlyReport(sources(spark, source_dir), scratch_dir(spark, "nightly_report"))
    job.run(dt.datetime(2015, 4, 1, tzinfo=dt.timezone.utc))
    job.run()
    return job.table()


NIGHTLY_DASHBOARD_RUN_SQL = f"""
SELECT * FROM ({CAMPAIGN_REPORT_SQL}) AS report
WHERE log_date NOT IN (SELECT event_day FROM ({FEED_COMPLETENESS_SQL}) AS feeds WHERE NOT complete)"""
