"""Loading deliveries into the processed tables.

Each feed load reads one delivery with the feed's declared schema, conforms
it, adds the audit columns and writes it: dimensions replace their table
whole; facts are upserted by key into a table partitioned by race-id range,
writing only the races the delivery touches (see ``paddock.sinks.loads``).

A journal records each finished feed while a delivery is being loaded. A
stopped run is restarted by calling ``ingest_delivery`` again: finished feeds are
skipped and the rest load normally; the tables end as an uninterrupted run
leaves them.
Once all its feeds are in, the delivery's next load is a new run that reads
everything again, so a corrected delivery replaces its rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.expressions import utc_now
from paddock.plans.replay import prepare_batch, with_audit
from paddock.sinks.files import list_names, read_marker, write_marker
from paddock.sinks.loads import read_loads, upsert_groups
from paddock.sinks.tables import current_content, read_back, replace_table
from paddock.sources.feeds import FEEDS, PARTITION_COLUMN, RACE_RANGE_WIDTH, FeedSpec, race_range
from paddock.sources.readers import deliveries, read_delivery, read_raw, task_count

DEFAULT_SOURCE = "results-service"
REPORT_SCHEMA = "feed STRING, file_date STRING, batch_rows BIGINT, table_rows BIGINT"


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the processed and reporting layers."""

    root: str

    def processed(self, name: str) -> str:
        return f"{self.root}/processed/{name}"

    def presentation(self, name: str) -> str:
        return f"{self.root}/presentation/{name}"

    def staging(self, name: str, file_date: str) -> str:
        return f"{self.root}/_staging/{name}/{file_date}"

    def journal(self, file_date: str, step: str) -> str:
        return f"{self.root}/_journal/{file_date}/{step}"

    def runs(self, file_date: str) -> str:
        """Marker that holds how often the delivery has been loaded to the end."""
        return self.journal(file_date, "runs")

    def reported(self, file_date: str) -> str:
        """Marker of a delivery that the reports include."""
        return self.journal(file_date, "reported")

    def written(self, name: str, file_date: str) -> str:
        """Marker that names the race ranges in which a feed's rows of the delivery lie."""
        return self.journal(file_date, f"ranges/{name}")

    def places(self, name: str) -> str:
        """Map of the seasons in which each race has rows of a reporting table."""
        return f"{self.root}/_places/{name}"

    def touched(self, run: str) -> str:
        """Marker of the seasons whose standings a run still has to recompute."""
        return self.journal(run, "touched-seasons")

    def layout(self) -> str:
        return f"{self.root}/_layout/race_range_width"


WIDTH_SETTING = "paddock.raceRangeWidth"


def range_width(spark: SparkSession, wh: Warehouse) -> int:
    """The race-range width of a warehouse's fact tables.

    Chosen once, from the session setting ``paddock.raceRangeWidth`` (see
    ``suggest_range_width``) or the default, and stored with the warehouse, so
    every later load partitions the same way even if the setting changes.
    """
    stored = read_marker(spark, wh.layout())
    if stored is not None:
        return int(stored)
    width = int(spark.conf.get(WIDTH_SETTING, str(RACE_RANGE_WIDTH)))
    write_marker(spark, wh.layout(), str(width))
    return width


#: Race ranges that a fact table may have before they are made wider than by default.
RANGES = 64


def fit_range_width(spark: SparkSession, wh: Warehouse, source: LandingSource, feeds: Sequence[FeedSpec], file_date: str) -> None:
    """Before the first load, choose a width that gives the largest feed one race range per task.

    Every load writes files into most ranges, so there should be no more than the tasks need. A width set for the
    session or stored before stays.
    """
    facts = {spec.name: (source.tasks(spark, spec), spec) for spec in feeds if spec.kind == "fact"}
    if not facts or spark.conf.get(WIDTH_SETTING, None) or read_marker(spark, wh.layout()) is not None:
        return
    tasks, largest = max(facts.values(), key=lambda fact: fact[0])
    races = source.batch(spark, largest, file_date).select(F.approx_count_distinct("raceId")).first()[0]
    write_marker(spark, wh.layout(), str(max(RACE_RANGE_WIDTH, -(-races // max(tasks, RANGES)))))


@dataclass(frozen=True)
class LandingSource:
    """Deliveries kept as Parquet datasets with a ``file_date`` column."""

    landing: str

    def batch(self, spark: SparkSession, spec: FeedSpec, file_date: str) -> DataFrame:
        return read_delivery(spark, spec, self.landing, file_date)

    def deliveries(self, spark: SparkSession, spec: FeedSpec) -> list[str]:
        return deliveries(spark, spec, self.landing)

    def tasks(self, spark: SparkSession, spec: FeedSpec) -> int:
        """Tasks that a delivery of the feed is dealt to."""
        return task_count(spark, spec, self.landing)


@dataclass(frozen=True)
class RawSource:
    """Deliveries as raw CSV/JSON files under ``<root>/<file_date>/``."""

    root: str

    def batch(self, spark: SparkSession, spec: FeedSpec, file_date: str) -> DataFrame:
        return read_raw(spark, spec, self.root, file_date)

    def deliveries(self, spark: SparkSession, spec: FeedSpec) -> list[str]:
        return [n for n in list_names(spark, self.root) if not n.startswith(("_", "."))]


@dataclass(frozen=True)
class FrameSource:
    """A delivery held as DataFrames by feed name, for files that come outside the landing zone."""

    frames: dict[str, DataFrame]

    def batch(self, spark: SparkSession, spec: FeedSpec, file_date: str) -> DataFrame:
        return self.frames[spec.name]


_SCHEMAS: dict[str, StructType] = {}


def processed_schema(spark: SparkSession, spec: FeedSpec) -> StructType:
    """Schema of a processed table, derived once from the feed spec (no data read)."""
    if spec.name not in _SCHEMAS:
        empty = spark.createDataFrame([], spec.landing_schema)
        out = with_audit(spec.conform(empty), "", utc_now())
        if spec.kind == "fact":
            out = out.withColumn(PARTITION_COLUMN, race_range("race_id"))
        _SCHEMAS[spec.name] = out.schema
    return _SCHEMAS[spec.name]


def read_processed(spark: SparkSession, wh: Warehouse, spec: FeedSpec) -> DataFrame:
    """A processed table as stored, without its partition column."""
    if spec.kind == "fact":
        return read_loads(spark, wh.processed(spec.name), processed_schema(spark, spec), "race_id").drop(PARTITION_COLUMN)
    return read_back(spark, current_content(spark, wh.processed(spec.name)), processed_schema(spark, spec))


def load_feed(spark: SparkSession, wh: Warehouse, spec: FeedSpec, batch: DataFrame, file_date: str,
              data_source: str, now: datetime, tasks: int | None = None) -> None:
    """Write one delivery of one feed into its processed table."""
    target = wh.processed(spec.name)
    if spec.kind == "dimension":
        replace_table(with_audit(prepare_batch(spec, batch), data_source, now, file_date), target)
        return
    prepared = with_audit(prepare_batch(spec, batch, cluster=PARTITION_COLUMN, width=range_width(spark, wh), tasks=tasks),
                          data_source, now, file_date)
    # with_audit keeps the partition column in place; move it last, where partitioned tables keep it.
    prepared = prepared.select(*[c for c in prepared.columns if c != PARTITION_COLUMN], PARTITION_COLUMN)
    touched = upsert_groups(spark, prepared, target, spec.keys, "race_id", spec.partition_by)
    note_ranges(spark, wh, spec, file_date, touched)


def note_ranges(spark: SparkSession, wh: Warehouse, spec: FeedSpec, file_date: str, touched: list[tuple] | None) -> None:
    """Remember which race ranges hold the delivery's rows; a delivery that comes again adds to them."""
    marker = wh.written(spec.name, file_date)
    known = json.loads(read_marker(spark, marker) or "[]")
    if touched is None:  # a first load fills every range that there is
        names = list_names(spark, wh.processed(spec.name))
        ranges = [n.split("=")[1] for n in names if n.startswith(f"{PARTITION_COLUMN}=")]
        touched = [(int(r) if r.lstrip("-").isdigit() else None,) for r in ranges]
    write_marker(spark, marker, json.dumps(sorted({*known, *(v for v, in touched)}, key=repr)))


def delivered_rows(spark: SparkSession, wh: Warehouse, spec: FeedSpec, file_date: str) -> DataFrame:
    """The rows of a processed fact table that the delivery wrote last; reads only the race ranges it touched."""
    ranges = [(r,) for r in json.loads(read_marker(spark, wh.written(spec.name, file_date)) or "[]")]
    rows = read_loads(spark, wh.processed(spec.name), processed_schema(spark, spec), "race_id", spec.partition_by, ranges)
    return rows.where(F.col("file_date") == file_date).drop(PARTITION_COLUMN)


def ingest_delivery(spark: SparkSession, wh: Warehouse, source, file_date: str,
                    data_source: str = DEFAULT_SOURCE, now: datetime | None = None,
                    feeds: Sequence[FeedSpec] = FEEDS,
                    after_feed: Callable[[FeedSpec, str], None] | None = None,
                    before_feed: Callable[[FeedSpec, str, DataFrame], None] | None = None,
                    counts: bool = True) -> list[tuple]:
    """Load the feeds of one delivery in order; stop at the first failure.

    Returns one ``(feed, file_date, batch_rows, table_rows)`` tuple per feed
    (the two counts are skipped, and NULL, with ``counts=False``). Feeds that a
    stopped run of this delivery finished are not loaded again. A feed without
    rows in the delivery leaves its table alone.
    ``before_feed`` sees each batch before it is loaded (for validation); it
    reports and never filters, so failing rows are loaded too.
    """
    now = now or utc_now()
    report = []
    runs = int(read_marker(spark, wh.runs(file_date)) or 0)
    if isinstance(source, LandingSource):
        fit_range_width(spark, wh, source, feeds, file_date)
    for spec in feeds:
        marker = wh.journal(file_date, f"run-{runs}/{spec.name}")
        finished = read_marker(spark, marker)
        if finished is None:
            if before_feed is not None:
                before_feed(spec, file_date, source.batch(spark, spec, file_date))
            batch = source.batch(spark, spec, file_date)
            # Raw rows, repeats included: a count over the delivery's pushed-down scan.
            batch_rows = batch.count() if counts else None
            filled = batch_rows > 0 if counts else not batch.isEmpty()
            if filled:
                tasks = source.tasks(spark, spec) if isinstance(source, LandingSource) and spec.kind == "fact" else None
                load_feed(spark, wh, spec, batch, file_date, data_source, now, tasks)
            if counts:
                replaced = filled and spec.kind == "dimension"
                table_rows = batch_rows if replaced else read_processed(spark, wh, spec).count()
            else:
                table_rows = None
            entry = {"batch_rows": batch_rows, "table_rows": table_rows}
            write_marker(spark, marker, json.dumps(entry))
        else:
            entry = json.loads(finished)
        report.append((spec.name, file_date, entry["batch_rows"], entry["table_rows"]))
        if after_feed is not None:
            after_feed(spec, file_date)
    write_marker(spark, wh.runs(file_date), str(runs + 1))
    return report


def ingest_deliveries(spark: SparkSession, wh: Warehouse, source, dates: Sequence[str] | None = None,
                      data_source: str = DEFAULT_SOURCE, feeds: Sequence[FeedSpec] = FEEDS,
                      after_feed: Callable[[FeedSpec, str], None] | None = None,
                      before_feed: Callable[[FeedSpec, str, DataFrame], None] | None = None,
                      report: list[tuple] | None = None, counts: bool = True) -> list[tuple]:
    """Load every delivery in date order (each delivery is one run with its own instant).

    Without ``dates``, every date on which any of the feeds has rows is loaded.
    Finished deliveries are added to ``report`` as they go, so a caller keeps them after a stop.
    A caller that has no use for the report's row counts saves their reads with ``counts=False``.
    """
    dates = dates if dates is not None else delivery_dates(spark, source, feeds)
    report = [] if report is None else report
    for file_date in sorted(dates):
        report.extend(ingest_delivery(spark, wh, source, file_date, data_source, None, feeds, after_feed,
                                      before_feed, counts))
    return report


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, REPORT_SCHEMA)


def delivery_dates(spark: SparkSession, source, specs: Sequence[FeedSpec] = FEEDS) -> list[str]:
    """All delivery dates seen in any of the given feeds, oldest first."""
    dates: set[str] = set()
    for spec in specs:
        dates.update(source.deliveries(spark, spec))
    return sorted(dates)
