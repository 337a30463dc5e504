"""Tests that queries with no SQL equivalent match Python reference implementations on sample, edge-case and empty tables."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

from rollbook.presets import (
    COMMON_FIELDS,
    FIELD_FORMATS,
    PRINT_FIELDS,
    PRINT_HEADER,
    SITE_URL,
    WEB_FIELDS,
    WEB_TO_COMMON_FIELDS,
)
from rollbook.queries import (
    audits,
    comparisons,
    crawls,
    files,
    printouts,
    school_list,
    steps,
    web,
)
from rollbook.queries.shared_sql import EXTRACTION_CTE
from tests.support import brute_force
from tests.support.frames import assert_same_rows, collect_tuples


def reference_scraped_records(data, **options):
    snapshots = data.rows("web_snapshots")
    return [
        (row[0], row[2], *item)
        for row in snapshots
        for item in brute_force.parse_school_items(row[3], **options)
    ]


def reference_printout_records(data):
    return collect_tuples(data.sql(printouts.SCHOOL_RECORDS_SQL))


def decode_table_files(data, table, decode):
    return [
        (path, *page)
        for path, _, content in data.rows(table)
        for page in decode(content)
    ]


def test_pdf_pages(spark, data):
    pages_df = files.extract_pdf_pages(spark, data.folder)
    assert_same_rows(
        pages_df.drop("error"),
        decode_table_files(data, "pdf_files", brute_force.plain_pdf_pages),
    )
    assert all(bool(row.error) == (row.status != "ok") for row in pages_df.collect())


def test_text_pages(spark, data):
    pages_df = files.decode_printout_files(spark, data.folder)
    assert_same_rows(
        pages_df.drop("error"),
        decode_table_files(data, "printout_files", brute_force.form_feed_pages),
    )
    assert all(bool(row.error) == (row.status != "ok") for row in pages_df.collect())


def test_decode_errors(spark, data):
    pages = decode_table_files(data, "pdf_files", brute_force.plain_pdf_pages)
    pages += decode_table_files(data, "printout_files", brute_force.form_feed_pages)
    errors_df = files.isolate_decode_errors(spark, data.folder)
    assert_same_rows(
        errors_df.drop("error"), [page[:3] for page in pages if page[2] != "ok"]
    )


def test_csv_header_audit(spark, data):
    expected = []
    for path, _, content in data.rows("csv_exports"):
        layout, header, records = brute_force.parse_csv_table(content)
        expected_header = {"print": PRINT_HEADER, "web": WEB_FIELDS}.get(layout)
        mismatch_counts = (
            (
                len(set(expected_header) - set(header)),
                sum(name not in expected_header for name in header),
            )
            if expected_header
            else (None, None)
        )
        has_bom = (content or b"").startswith(b"\xef\xbb\xbf")
        ragged_count = sum(len(r) != len(header) for r in records)
        expected.append(
            (
                path,
                layout,
                has_bom,
                len(header),
                len(records),
                ragged_count,
                *mismatch_counts,
            )
        )
    assert_same_rows(files.csv_header_audit(spark, data.folder), expected)


def test_web_records(spark, data):
    expected = [(row[0], *row[2:]) for row in reference_scraped_records(data)]
    assert_same_rows(web.web_directory_to_csv(spark, data.folder), expected)


def test_individual_web_job_steps(spark, data):
    rows = [
        (row[0], *row[2:])
        for row in reference_scraped_records(data, with_item_text=True)
    ]
    assert_same_rows(
        steps.explode_list_items(spark, data.folder), [row[:2] for row in rows]
    )
    assert_same_rows(
        steps.extract_item_anchor(spark, data.folder), [row[:4] for row in rows]
    )
    assert_same_rows(
        steps.extract_item_fields(spark, data.folder),
        [row[:2] + row[4:9] for row in rows],
    )
    assert_same_rows(
        steps.join_text_nodes(spark, data.folder), [row[:2] + row[9:] for row in rows]
    )


def test_page_readiness(spark, data):
    counts = [
        (*row[:2], len(brute_force.parse_school_items(row[3])))
        for row in data.rows("web_snapshots")
    ]
    assert_same_rows(
        web.web_page_readiness(spark, data.folder),
        [(*row, row[2] > 0) for row in counts],
    )


def test_navigation_items(spark, data):
    expected = [
        (row[0], *item)
        for row in data.rows("pages")
        for item in brute_force.parse_navigation_items(row[2])
    ]
    assert_same_rows(web.extract_navigation_items(spark, data.folder), expected)


def test_field_drift(spark, data):
    records_by_week = defaultdict(list)
    expected = []
    previous_rates = {}
    for _, timestamp, _, *values in reference_scraped_records(data):
        records_by_week[timestamp.date() - timedelta(days=timestamp.weekday())].append(
            values
        )
    for week, records in sorted(records_by_week.items()):
        for field, values in zip(WEB_FIELDS, zip(*records)):
            non_empty_count = sum(map(bool, values))
            expected.append(
                (
                    week,
                    field,
                    len(records),
                    non_empty_count,
                    non_empty_count / len(records),
                    previous_rates.get(field),
                )
            )
            previous_rates[field] = non_empty_count / len(records)
    assert_same_rows(web.web_field_drift(spark, data.folder), expected)


def test_unified_records(spark, data):
    printed_at = {
        doc_id: timestamp for doc_id, _, timestamp, _ in data.rows("printouts")
    }
    expected = [
        ("print", *row[:2], printed_at.get(row[0]), *row[2:], "")
        for row in reference_printout_records(data)
    ]
    for (
        page_id,
        timestamp,
        item_no,
        name,
        link,
        address,
        phone,
        grades,
        charter,
        network,
    ) in reference_scraped_records(data):
        expected.append(
            (
                "web",
                page_id,
                item_no,
                timestamp,
                name,
                address,
                phone,
                charter,
                grades,
                "",
                link,
                network,
            )
        )
    assert_same_rows(comparisons.unified_school_records(spark, data.folder), expected)


def test_compare_print_and_web(spark, data):
    printed_at = {
        doc_id: timestamp
        for doc_id, _, timestamp, _ in data.rows("printouts")
        if timestamp
    }
    print_by_url, web_by_url, expected = {}, {}, []
    for *_, name, address, phone, _, grades, _, url in sorted(
        (printed_at[row[0]], *row)
        for row in reference_printout_records(data)
        if row[0] in printed_at
    ):
        print_by_url[url] = (name, address, phone.removesuffix("Charter"), grades)
    for *_, name, link, address, phone, grades, _, _ in sorted(
        (row[1], *row) for row in reference_scraped_records(data)
    ):
        web_by_url[SITE_URL + link if link.startswith("/school/") else link] = (
            name,
            address,
            phone,
            grades,
        )
    for url in {*print_by_url, *web_by_url} - {""}:
        print_row, web_row = print_by_url.get(url), web_by_url.get(url)
        field_matches = (
            [x == y for x, y in zip(print_row, web_row)]
            if print_row and web_row
            else [None] * 4
        )
        expected.append(
            (
                url,
                "both" if print_row and web_row else "print" if print_row else "web",
                print_row and print_row[0],
                web_row and web_row[0],
                *field_matches,
            )
        )
    assert_same_rows(comparisons.compare_print_and_web(spark, data.folder), expected)


def test_consolidated_directory(spark, data):
    printed_at = {
        doc_id: timestamp for doc_id, _, timestamp, _ in data.rows("printouts")
    }
    source_records = [
        (None, "list", dict(zip(PRINT_FIELDS, row[2:])))
        for row in data.rows("school_list")
    ]
    for row in collect_tuples(data.sql(printouts.REPAIRED_RECORDS_SQL)):
        source_records.append(
            (
                printed_at.get(row[0]),
                "print",
                dict(zip(PRINT_FIELDS, row[2:]), charter_type=""),
            )
        )
    for _, _, url, timestamp, name, link, *rest in data.rows("scrape_archive"):
        values = (name, brute_force.resolve_link(url, link or "")[0], *rest)
        source_records.append(
            (timestamp, "web", dict(zip(WEB_TO_COMMON_FIELDS.values(), values)))
        )

    records_by_url, expected = defaultdict(list), []
    for timestamp, source, record in source_records:
        if url_match := re.match(
            rf"{SITE_URL}/school/[^/?#\s]+/", record.pop("school_profile_url") or ""
        ):
            records_by_url[url_match[0]].append(
                ([timestamp] if timestamp else [], source, record)
            )
    formats = FIELD_FORMATS | dict.fromkeys(
        ["school_name", "charter_type", "network"], "(?s).+"
    )
    for url, school_records in records_by_url.items():
        row = [url]
        for field in (
            field for field in COMMON_FIELDS if field != "school_profile_url"
        ):
            values = [
                (timestamp, record.get(field) or "")
                for timestamp, _, record in school_records
            ]
            row.append(
                max(
                    (
                        value
                        for value in values
                        if re.fullmatch(formats[field], value[1])
                    ),
                    default=[""],
                )[-1]
            )
        timestamps, sources, _ = zip(*school_records)
        expected.append(
            (
                *row,
                max(timestamps)[0] if any(timestamps) else None,
                ",".join(sorted(set(sources))),
            )
        )
    assert_same_rows(comparisons.consolidated_directory(spark, data.folder), expected)


def test_closest_listed_name(spark, data):
    regions = {
        doc_id: region
        for doc_id, region, *_ in data.rows("printouts")
        if region is not None
    }
    names = [
        (regions[row[0]], row[2])
        for row in reference_printout_records(data)
        if row[0] in regions
    ]
    candidates = [
        (region, name, entry_id)
        for entry_id, region, name, *_ in data.rows("school_list")
        if name
    ]
    assert_same_rows(
        comparisons.closest_listed_name(spark, data.folder),
        brute_force.find_nearest_names(names, candidates),
    )


def test_resolved_links(spark, data):
    expected = set()
    for run_id, item_no, url, _, _, link, *_ in data.rows("scrape_archive"):
        if link:
            resolved_url, path = brute_force.resolve_link(url, link)
            slug_match = re.match("/school/([^/]+)", path)
            expected.add(
                (run_id, item_no, link, resolved_url, slug_match and slug_match[1])
            )
    assert_same_rows(crawls.resolve_profile_links(spark, data.folder), expected)


def test_identity_clusters(spark, data):
    match_keys = {
        (run_id, item_no): (link or None, (name, address) if name and address else None)
        for run_id, item_no, _, _, name, link, address, *_ in data.rows(
            "scrape_archive"
        )
    }
    expected = [
        (*node, *component_id, size)
        for node, (component_id, size) in brute_force.find_connected_components(
            match_keys
        ).items()
    ]
    assert_same_rows(crawls.school_identity_clusters(spark, data.folder), expected)


def test_campus_groups(spark, data):
    match_keys = {}
    for entry_id, _, _, address, phone, *_ in data.rows("school_list"):
        normalized_address = (address or "").strip().upper()
        phone_digits = re.sub("[^0-9]", "", phone or "")
        match_keys[entry_id] = (
            normalized_address if re.match("[0-9]", normalized_address) else None,
            phone_digits if len(phone_digits) == 10 else None,
        )
    expected = [
        (node, *component)
        for node, component in brute_force.find_connected_components(match_keys).items()
    ]
    assert_same_rows(school_list.campus_groups(spark, data.folder), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    values = defaultdict(list)
    for _, _, _, timestamp, name, link, address, phone, _, _, network in data.rows(
        "scrape_archive"
    ):
        for period in (f"{timestamp:%Y-%m}", "all"):
            for field, value in dict(
                name=name, link=link, address=address, phone=phone, network=network
            ).items():
                values[period, field] += [value] if value else []
    rows = collect_tuples(crawls.approx_distinct_profile(spark, data.folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(non_empty_values)) for key, non_empty_values in values.items()
    )
    for period, field, _, estimate in rows:
        exact = len(set(values[period, field]))
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_frequent_lines_are_within_error_bounds(spark, data):
    lines = collect_tuples(
        data.sql(
            f"{EXTRACTION_CTE} SELECT line, reason IS NOT NULL FROM lines WHERE line != ''"
        )
    )
    counts = Counter(line for line, _ in lines)
    is_noise = dict(lines)
    total = len(lines)
    rows = collect_tuples(audits.approx_frequent_lines(spark, data.folder))
    assert {line for line, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for line, estimate, *rest in rows:
        assert counts[line] >= 0.001 * total >= abs(estimate - counts[line])
        assert rest == [total, is_noise[line]]
