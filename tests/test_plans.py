"""Tests for scans, shuffles and Python execution in the physical plans."""

import re

import pytest

from rollbook.operators.ordered import BLOCK_COLUMN
from rollbook.plans.document_audits import stage_counts
from rollbook.plans.extraction import extract_records
from rollbook.plans.web_job import scrape_records
from rollbook.presets import DIRECTORY_REPAIR_RULES
from rollbook.queries import files, printouts, school_list, steps
from rollbook.sources.tables import read_table
from rollbook.workspace import materialize_as_table
from tests.support.frames import get_final_plan, make_pages_df


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize(
    "repairs", [None, DIRECTORY_REPAIR_RULES], ids=["plain", "repaired"]
)
def test_page_text_is_scanned_and_shuffled_once_and_partitioned_by_block(
    spark, awkward, repairs
):
    plan = get_final_plan(
        extract_records(
            read_table(spark, awkward.folder, "printout_pages"), repairs=repairs
        )
    )
    assert len(re.findall(r"ReadSchema: struct<[^>]*text:string", plan)) == 1
    assert "partial_collect_set" in plan and "decoded_at" not in plan
    assert not re.search("Python|Arrow|SinglePartition", plan)
    line_windows = [
        line for line in plan.split("\n") if " Window " in line and "line_no" in line
    ]
    block_partition_pattern = re.compile(rf"\], \[doc_id#\d+L, {BLOCK_COLUMN}#")
    assert line_windows and all(map(block_partition_pattern.search, line_windows))
    # After the page shuffle, partially aggregated records are shuffled once and lines are never shuffled.
    post_shuffle, pre_shuffle = plan[: plan.index("collect_set")].split("Exchange")
    assert (
        "count_if(is_start" not in post_shuffle
        and "partial_max_by(value" in pre_shuffle
    )


@pytest.mark.parametrize("job", [extract_records, stage_counts])
def test_block_boundaries_and_records_share_cleaning_classification_and_aggregation(
    spark, job
):
    school_lines = ["Oak Hill Academy", "1 Oak St, Alton, IL 62002"]
    plan = get_final_plan(
        job(
            materialize_as_table(
                make_pages_df(
                    spark, dict.fromkeys(range(1, 400), school_lines), {1: school_lines}
                )
            )
        )
    )
    assert (
        plan.count("Generate posexplode(split(text")
        == plan.count(" AS line_type#")
        == 1
    )
    assert (
        len([line for line in plan.split("\n") if "partial_max_by(value" in line]) == 1
    )
    assert len([line for line in plan.split("\n") if "Privacy - Terms" in line]) == 1


def test_classify_lines_skips_cross_block_join(spark, awkward):
    plan = get_final_plan(printouts.classify_lines(spark, awkward.folder))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_extract_records_is_lazy(spark):
    failing_df = spark.range(3).selectExpr(
        "id AS doc_id", "int(raise_error('read')) AS page_no", "'' AS text"
    )
    assert (
        extract_records(failing_df.selectExpr("*", "string(NULL) AS error")).columns[0]
        == "doc_id"
    )


def test_scrape_records_uses_one_python_pass_and_no_shuffle(spark, sample):
    plan = get_final_plan(
        scrape_records(read_table(spark, sample.folder, "web_snapshots"), "page_id")
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan


@pytest.mark.parametrize("query", [files.decode_printout_files, files.csv_header_audit])
def test_text_and_csv_files_are_parsed_in_scan_stage(spark, sample, query):
    assert not re.search(
        "Python|Arrow|Exchange", get_final_plan(query(spark, sample.folder))
    )


def test_string_filters_are_pushed_down(spark, sample):
    assert "StringContains(sqrp_rating,Level 2)" in get_final_plan(
        school_list.level_2_schools(spark, sample.folder)
    )


def test_top_k_queries_apply_limit_before_shuffle(spark, sample):
    assert "10, Partial" in get_final_plan(
        school_list.top_grade_ranges_by_region(spark, sample.folder)
    )
    assert "TakeOrderedAndProject" in get_final_plan(
        steps.top_k_values(spark, sample.folder)
    )
