"""Incrementally updated tables built from web listing snapshots and scraped rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import is_non_empty
from rollbook.operators.listings import count_items, extract_list_items
from rollbook.plans.history import TRACKED_FIELDS
from rollbook.presets import WEB_DIRECTORY_RULES
from rollbook.rules import ListRules
from rollbook.sinks.tables import AppendTable, KeyedTable, build_string_columns_ddl
from rollbook.sources.tables import SCHEMAS
from rollbook.streaming.editions import upsert_latest_editions
from rollbook.streaming.runner import StreamJob
from rollbook.workspace import cached, materialize


class CurrentListings(StreamJob):
    """Maintains the records of each listing's latest loaded snapshot. Failed loads leave the records unchanged."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: ListRules = WEB_DIRECTORY_RULES
    ):
        super().__init__(folder)
        self.rules = rules
        schema = f"url STRING, item_no INT, page_id BIGINT, fetched_at TIMESTAMP, {build_string_columns_ddl(rules.field_names)}"
        self.records = KeyedTable(
            spark, f"{folder}/records", schema, ["url", "item_no"], bucket_by=["url"]
        )
        self.not_ready = AppendTable(
            spark,
            f"{folder}/not_ready",
            "url STRING, page_id BIGINT, fetched_at TIMESTAMP",
        )

    def store_batch(self, snapshots_df: DataFrame, batch_id: int) -> None:
        """Upsert the records from a batch of snapshots and log the snapshots that did not load."""
        pages_df = snapshots_df.select("url", "page_id", "fetched_at", "html")
        with cached(
            extract_list_items(pages_df, self.rules, keep_empty_pages=True)
        ) as items_df:
            self.not_ready.append(
                items_df.filter("item_no IS NULL").hint("rebalance"), batch_id
            )
            loaded_df = items_df.filter("item_no IS NOT NULL")
            upsert_latest_editions(
                self.records, loaded_df, "url", ["fetched_at", "page_id"], batch_id
            )

    def read(self) -> DataFrame:
        """Return the current records of every listing."""
        return self.records.read()


class PageVisits(StreamJob):
    """Sessionizes each listing's snapshots into visits and records whether the list loaded before the timeout.

    An arbitrarily late snapshot may extend a visit or merge two. Spark's session windows require
    a watermark that would drop it, so visits are stored as intervals and merged instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ListRules = WEB_DIRECTORY_RULES,
        gap_seconds: int = 300,
        load_limit_seconds: int = 120,
    ):
        super().__init__(folder)
        self.rules = rules
        self.gap_micros = gap_seconds * 10**6
        self.load_limit_micros = load_limit_seconds * 10**6
        schema = (
            "url STRING, started_at TIMESTAMP, ended_at TIMESTAMP, snapshots BIGINT,"
            " first_ready_at TIMESTAMP, outcome STRING"
        )
        self.visits = KeyedTable(
            spark, f"{folder}/visits", schema, ["url", "started_at"], bucket_by=["url"]
        )

    def store_batch(self, snapshots_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of snapshots into the stored visits."""
        # Pre-aggregate into time slots one session gap wide, since snapshots in a slot always share a visit.
        # However often a listing is fetched, the window below sees one row per slot plus a few adjacent stored visits.
        slots_df = materialize(
            count_items(snapshots_df.select("url", "fetched_at", "html"), self.rules)
            .groupBy("url", self._slot("fetched_at").alias("slot"))
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                F.count("*").alias("snapshots"),
                F.expr("min(fetched_at) FILTER (WHERE ready) AS first_ready_at"),
            )
        )
        candidate_slots = F.explode(
            F.sequence(self._slot("started_at") - 1, self._slot("ended_at") + 1)
        )
        stored_df = self.visits.read(matching=slots_df.select("url")).withColumn(
            "slot", candidate_slots
        )
        stored_df = (
            stored_df.join(slots_df, ["url", "slot"], "semi").drop("slot").distinct()
        )
        url_window = Window.partitionBy("url").orderBy("started_at", "slot")
        max_previous_end = F.max("ended_at").over(
            url_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        follows_gap = (
            F.unix_micros("started_at") - F.unix_micros(max_previous_end)
            > self.gap_micros
        )
        loaded_in_time_expr = f"unix_micros(min(first_ready_at)) - unix_micros(min(started_at)) <= {self.load_limit_micros}"
        intervals_df = (
            slots_df.unionByName(stored_df, allowMissingColumns=True)
            .withColumn("follows_gap", F.ifnull(follows_gap, F.lit(True)))
            .withColumn("visit_no", F.count_if("follows_gap").over(url_window))
        )
        with cached(intervals_df):
            visits_df = intervals_df.groupBy("url", "visit_no").agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("snapshots").alias("snapshots"),
                F.min("first_ready_at").alias("first_ready_at"),
                F.expr(f"IF({loaded_in_time_expr}, 'loaded', 'timed_out') AS outcome"),
                F.count("slot").alias("new_slots"),
            )
            superseded_df = intervals_df.filter("slot IS NULL AND NOT follows_gap")
            self.visits.merge(
                visits_df.filter("new_slots > 0"), superseded_df, batch_id
            )

    def _slot(self, time_col: str) -> Column:
        return F.expr(
            f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {self.gap_micros})) DIV {self.gap_micros}"
        )

    def read(self) -> DataFrame:
        """Return all visits recorded so far."""
        return self.visits.read()


class CurrentSchools:
    """Maintains the latest scraped record for each profile link, with first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"link STRING, {build_string_columns_ddl(TRACKED_FIELDS)},"
            " first_seen TIMESTAMP, last_seen TIMESTAMP, run_id BIGINT, item_no INT"
        )
        self.schools = KeyedTable(spark, f"{folder}/schools", schema, ["link"])
        row_schema = SCHEMAS["scrape_archive"]
        row_key = ["run_id", "item_no"]
        self.without_link = KeyedTable(
            spark, f"{folder}/without_link", row_schema, row_key
        )

    def upsert(self, scraped_df: DataFrame) -> None:
        """Upsert a batch of scraped rows, keyed by link.

        A late row never overwrites a newer one, so batches can arrive in any order or be replayed after a failure.
        """
        self.without_link.merge(scraped_df.filter(~is_non_empty("link")))
        updates_df = scraped_df.filter("link != ''").fillna("", TRACKED_FIELDS)
        updates_df = updates_df.selectExpr(
            "*", "scraped_at AS first_seen", "scraped_at AS last_seen"
        )
        stored_df = self.schools.read(matching=updates_df.select("link"))
        latest_record = F.max(
            F.struct("last_seen", "run_id", "item_no", *TRACKED_FIELDS)
        ).alias("latest")
        merged_df = (
            updates_df.select(*stored_df.columns)
            .union(stored_df)
            .groupBy("link")
            .agg(F.min("first_seen").alias("first_seen"), latest_record)
        )
        self.schools.merge(merged_df.select("link", "first_seen", "latest.*"))

    def read(self) -> DataFrame:
        """Return the current record for each link."""
        return self.schools.read().drop("run_id", "item_no")
