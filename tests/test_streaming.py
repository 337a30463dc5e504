"""Tests that incremental jobs match a full batch run, regardless of arrival order or where they are interrupted."""

import os
import random
from collections import Counter
from contextlib import contextmanager

import pytest

from rollbook.operators.ordered import BLOCK_COLUMN
from rollbook.plans.extraction import extract_records
from rollbook.queries.shared_sql import (
    EXTRACTION_CTE,
    FORM_FEED_PAGES_SQL,
    PRINT_COLUMNS_SQL,
    build_extraction_cte,
)
from rollbook.sinks.tables import BUCKETS_CONFIG_KEY, AppendTable, KeyedTable
from rollbook.streaming.pages import AssembledRecords, DecodeHealth
from rollbook.streaming.printouts import CurrentDirectories, MonthlyRatings, PrintoutLog
from rollbook.streaming.runner import watch_files, watch_table
from rollbook.streaming.web import CurrentListings, CurrentSchools, PageVisits
from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    at,
    make_df,
    make_pages_df,
    collect_tuples,
    write_files,
    write_parquet,
)

LOADED_LIST_MARKER = "<ul class=schools-list><li>"


def split_into_batches(dataset, table, num_batches=3):
    rows = dataset.rows(table)
    random.Random(0).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


@contextmanager
def stopped_after(writes):
    """Inject a failure as soon as `writes` table writes have committed, and assert that the block raises it."""
    completed_writes = []

    def inject_failure(write_method):
        def wrapper(*args, **kwargs):
            completed_writes.append(write_method(*args, **kwargs))
            if len(completed_writes) == writes:
                raise RuntimeError("stopped on purpose")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(AppendTable, "append", inject_failure(AppendTable.append))
        patch.setattr(KeyedTable, "merge", inject_failure(KeyedTable.merge))
        yield


@pytest.fixture
def replay(spark, awkward, tmp_path):
    """Stream a table in three micro-batches, failing and restarting the second after each of its writes in turn."""

    def run(job_class, table, writes_per_batch):
        def process_available_batches():
            job = job_class(spark, f"{tmp_path}/store")
            job.follow(
                watch_table(spark, f"{tmp_path}/landing", table, files_per_batch=1)
            ).awaitTermination()
            return job

        for batch_id, rows in enumerate(split_into_batches(awkward, table)):
            write_parquet(tmp_path / f"landing/{batch_id}.parquet", rows, table)
            if batch_id == 0:
                process_available_batches()
        for writes in range(1, writes_per_batch + 1):
            with stopped_after(writes):
                process_available_batches()
        return process_available_batches()

    return run


@pytest.fixture(scope="module")
def file_records(awkward):
    columns = f"path, record_no, modified_at, {PRINT_COLUMNS_SQL}"
    query = f"SELECT {columns} FROM records JOIN printout_files ON path = doc_id"
    return collect_tuples(
        awkward.sql(build_extraction_cte(FORM_FEED_PAGES_SQL) + query)
    )


@pytest.fixture(scope="module")
def file_errors(awkward):
    files = awkward.rows("printout_files")
    pages = [
        (*file[:2], *page[:2])
        for file in files
        for page in brute_force.form_feed_pages(file[2])
    ]
    return [page for page in pages if page[3] != "ok"]


def test_each_file_is_logged_once(replay, file_records, file_errors):
    log = replay(PrintoutLog, "printout_files", writes_per_batch=2)
    assert_same_rows(log.read(), file_records)
    assert_same_rows(log.errors.read().drop("error"), file_errors)


def test_watched_folder_ingests_files_regardless_of_age(spark, tmp_path):
    log = PrintoutLog(spark, f"{tmp_path}/store")
    for path, modified_at in [("new/a 1.txt", at(days=400)), ("old/b.txt", at())]:
        folder = write_files(
            tmp_path / "inbox", {path: b"Oak Hill Academy\f1 Oak St, Alton, IL 62002"}
        )
        os.utime(f"{folder}/{path}", (modified_at.timestamp(), modified_at.timestamp()))
        log.follow(watch_files(spark, folder, "*.txt")).awaitTermination()
    assert_same_rows(
        log.read().select("path", "modified_at"),
        [("new/a 1.txt", at(days=400)), ("old/b.txt", at())],
    )


def test_each_watched_file_is_logged_once_when_new_files_arrive_before_restart(
    spark, tmp_path
):
    log = PrintoutLog(spark, f"{tmp_path}/store")
    content = b"Oak Hill Academy\f1 Oak St, Alton, IL 62002"
    folder = write_files(tmp_path / "inbox", {"_a.txt": content, "empty.txt": b""})
    with stopped_after(writes=3):
        log.follow(watch_files(spark, folder)).awaitTermination()
    write_files(folder, {".later/print 10:30.txt": content, "also empty.txt": b""})
    log.follow(watch_files(spark, folder)).awaitTermination()

    assert_same_rows(
        log.read().select("path"), [("_a.txt",), (".later/print 10:30.txt",)]
    )
    assert_same_rows(
        log.errors.read().select("path"), [("empty.txt",), ("also empty.txt",)]
    )


def test_monthly_ratings_do_not_double_count_files(replay, file_records):
    keys = [(row[2].date().replace(day=1), row[8]) for row in file_records]
    school_counts = Counter(keys)
    phone_counts = Counter(key for key, row in zip(keys, file_records) if row[5])
    counts_df = replay(MonthlyRatings, "printout_files", writes_per_batch=1).read()
    assert_same_rows(
        counts_df,
        [(*key, school_counts[key], phone_counts[key]) for key in school_counts],
    )


def test_assembled_records_match_batch_result(replay, awkward):
    columns = f"doc_id, first_page, first_line, {PRINT_COLUMNS_SQL}"
    expected = awkward.sql(
        f"{EXTRACTION_CTE} SELECT {columns} FROM assembled SEMI JOIN records USING (doc_id, record_no)"
    )
    assert_same_rows(
        replay(AssembledRecords, "printout_pages", writes_per_batch=2).read(),
        collect_tuples(expected),
    )


def test_late_pages_complete_update_and_delete_records(spark, tmp_path):
    pages = {
        1: ["Oak Hill Academy"],
        300: [
            "1 Oak St, Alton, IL 62002",
            "Fir Road Campus",
            "3 Fir Rd, Alton, IL 62002",
            "Ash Lane School",
        ],
        301: ["4 Ash Ln, Alton, IL 62002"],
        150: ["Level 1"],
        140: ["Elm Street Lyceum"],
        2: ["2 Elm St, Alton, IL 62002"],
    }
    job = AssembledRecords(spark, str(tmp_path))
    received_pages = {}
    for batch_id, page_no in enumerate([*pages, 300]):
        job.store_batch(make_pages_df(spark, {page_no: pages[page_no]}), batch_id)
        received_pages[page_no] = pages[page_no]
        expected_df = extract_records(make_pages_df(spark, received_pages)).drop(
            "record_no"
        )
        assert_same_rows(
            job.read().drop("page_no", "line_no"), collect_tuples(expected_df)
        )


def test_late_pages_access_only_adjacent_blocks(spark, tmp_path, configure):
    configure({BUCKETS_CONFIG_KEY: "32"})
    job = AssembledRecords(spark, str(tmp_path))
    school_lines = ["Oak Hill Academy", "1 Oak St, Alton, IL 62002"]
    job.store_batch(
        make_pages_df(spark, dict.fromkeys(range(1, 4000, 2), school_lines)), 0
    )
    boundaries_df = job.ends_around(
        make_df(spark, [(1, 9)], f"doc_id BIGINT, {BLOCK_COLUMN} INT")
    )
    assert_same_rows(boundaries_df.select(BLOCK_COLUMN).distinct(), [(8,), (9,), (10,)])
    assert len(boundaries_df.inputFiles()) <= 3

    before_df = job.read()
    job.store_batch(make_pages_df(spark, {2: ["Level 1"], 4000: ["Level 2"]}), 1)
    assert_same_rows(
        job.read().exceptAll(before_df).select("page_no", "sqrp_rating"),
        [(1, "Level 1"), (3999, "Level 2")],
    )
    assert (
        len(list(tmp_path.glob("records/version=1/bucket=*"))) <= 2
        and job.read().count() == 2000
    )


def test_decode_health_deduplicates_pages_using_rocksdb_state(
    replay, awkward, tmp_path
):
    lines_per_page = Counter(
        collect_tuples(
            awkward.sql(f"{EXTRACTION_CTE} SELECT doc_id, page_no FROM cleaned")
        )
    )
    received = Counter()
    failed = Counter()
    cleaned_lines = Counter()
    for doc_id, page_no, text, error, timestamp in set(awkward.rows("printout_pages")):
        received[timestamp.date()] += 1
        failed[timestamp.date()] += text is None or error is not None
        cleaned_lines[timestamp.date()] += lines_per_page[doc_id, page_no]
    daily_df = replay(DecodeHealth, "printout_pages", writes_per_batch=1).read()
    assert_same_rows(
        daily_df,
        [
            (day, n, failed[day], failed[day] / n, cleaned_lines[day])
            for day, n in received.items()
        ],
    )
    assert any(tmp_path.glob("store/progress/state/**/*.sst"))


def test_listings_keep_latest_loaded_snapshot(replay, awkward):
    snapshots = awkward.rows("web_snapshots")
    listings = replay(CurrentListings, "web_snapshots", writes_per_batch=2)
    assert_same_rows(listings.read(), brute_force.current_listings(snapshots))
    not_ready = [
        row[:1] for row in snapshots if not brute_force.parse_school_items(row[3])
    ]
    assert_same_rows(listings.not_ready.read().select("page_id"), not_ready)


def test_shorter_listing_deletes_rows_and_stale_or_failed_snapshots_are_ignored(
    spark, tmp_path
):
    listings = CurrentListings(spark, str(tmp_path))
    for batch_id, (seconds, html) in enumerate(
        [
            (10, LOADED_LIST_MARKER * 2),
            (20, LOADED_LIST_MARKER),
            (5, LOADED_LIST_MARKER * 3),
            (30, None),
        ],
        start=1,
    ):
        listings.store_batch(
            make_df(spark, [(batch_id, "u", at(seconds), html)], "web_snapshots"),
            batch_id,
        )
    assert collect_tuples(listings.read().select("page_id", "item_no")) == [(2, 1)]


def test_visits_match_batch_result(replay, awkward):
    visits_df = replay(PageVisits, "web_snapshots", writes_per_batch=1).read()
    assert_same_rows(visits_df, brute_force.visits(awkward.rows("web_snapshots")))


def test_late_snapshot_merges_two_visits(spark, tmp_path):
    visits = PageVisits(spark, str(tmp_path))
    visits.store_batch(
        make_df(
            spark,
            [(1, "u", at(0), None), (2, "u", at(600), LOADED_LIST_MARKER)],
            "web_snapshots",
        ),
        0,
    )
    assert_same_rows(
        visits.read().select("started_at", "outcome"),
        [(at(0), "timed_out"), (at(600), "loaded")],
    )
    visits.store_batch(
        make_df(
            spark,
            [(3, "u", at(300), None), (4, "u", at(900.000001), None)],
            "web_snapshots",
        ),
        1,
    )
    assert_same_rows(
        visits.read(),
        [
            ("u", at(0), at(600), 3, at(600), "timed_out"),
            ("u", at(900.000001), at(900.000001), 1, None, "timed_out"),
        ],
    )


def test_directories_keep_latest_file_with_records(
    spark, awkward, tmp_path, file_records, file_errors
):
    first_df, second_df, third_df = (
        make_df(spark, rows, "printout_files")
        for rows in split_into_batches(awkward, "printout_files")
    )
    directories = CurrentDirectories(spark, str(tmp_path))
    directories.refresh(first_df)
    with stopped_after(writes=2):
        directories.refresh(second_df)
    directories.refresh(third_df.union(second_df).union(first_df))

    latest_paths = {
        row[0].rpartition("/")[0]: row[0]
        for row in sorted(file_records, key=lambda row: (row[2], row[0]))
    }
    folder_by_path = {path: folder for folder, path in latest_paths.items()}
    expected = [
        (folder_by_path[path], record_no, path, *rest)
        for path, record_no, *rest in file_records
        if path in folder_by_path
    ]
    assert_same_rows(directories.read(), expected)
    assert_same_rows(directories.errors.read().drop("error"), file_errors)
    assert_same_rows(
        directories.finished.read(), [row[:2] for row in awkward.rows("printout_files")]
    )


def test_upserts_are_order_independent_and_idempotent(spark, awkward, tmp_path):
    first_df, second_df, third_df = (
        make_df(spark, rows, "scrape_archive")
        for rows in split_into_batches(awkward, "scrape_archive")
    )
    schools = CurrentSchools(spark, str(tmp_path))
    schools.upsert(first_df)
    rows_before = collect_tuples(schools.read())
    with stopped_after(writes=1):
        schools.upsert(second_df)
    assert_same_rows(schools.read(), rows_before)
    for batch_df in (third_df, second_df, first_df):
        schools.upsert(batch_df)

    expected = {}
    rows = awkward.rows("scrape_archive")
    for _, _, _, timestamp, name, link, *other_fields in sorted(
        rows, key=lambda row: (row[3], *row[:2])
    ):
        if link:
            first_seen = expected[link][-2] if link in expected else timestamp
            expected[link] = (
                link,
                *[value or "" for value in (name, *other_fields)],
                first_seen,
                timestamp,
            )
    assert_same_rows(schools.read(), expected.values())
    assert_same_rows(schools.without_link.read(), {row for row in rows if not row[5]})
