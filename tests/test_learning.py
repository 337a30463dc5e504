"""Tests for the trained models: holdout accuracy, label leakage, reproducibility and persistence."""

import re
from collections import Counter

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F
from rollbook.learning.matching import (
    compare_pairs,
    train_and_score_pairs,
    score_pairs,
    train_match_model,
)
from rollbook.learning.selectors import (
    apply_rules,
    extract_with_learned_selectors,
    learn_rules,
)
from rollbook.sources.tables import read_tables
from rollbook.workspace import materialize_as_table
from tests.support.frames import (
    assert_same_rows,
    at,
    get_final_plan,
    make_df,
    collect_tuples,
)


def test_match_model_is_accurate_on_holdout_without_label_leakage(
    spark, sample, tmp_path
):
    pairs_df, *record_dfs = read_tables(
        spark, sample.folder, "match_reviews", "scrape_archive", "school_list"
    )
    scored_rows = collect_tuples(
        train_and_score_pairs(pairs_df, *record_dfs, str(tmp_path))
    )
    labels = {
        pair[0]: pair[4] for pair in sample.rows("match_reviews") if pair[4] is not None
    }
    confusion_matrix = Counter(
        (prediction, labels[pair_id])
        for pair_id, held_out, _, prediction in scored_rows
        if held_out and pair_id in labels
    )
    true_positives = confusion_matrix[True, True]
    total = confusion_matrix.total()
    accuracy = (true_positives + confusion_matrix[False, False]) / total
    assert total >= 100 and accuracy >= 0.92

    metrics = (
        total,
        accuracy,
        true_positives / (true_positives + confusion_matrix[True, False]),
        true_positives / (true_positives + confusion_matrix[False, True]),
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quality"), [metrics])
    rescored_df = score_pairs(
        compare_pairs(pairs_df, *record_dfs),
        LogisticRegressionModel.load(f"{tmp_path}/model"),
    )
    assert_same_rows(
        rescored_df.select("pair_id", "score"),
        [(row[0], row[2]) for row in scored_rows],
    )

    flipped_labels_df = pairs_df.withColumn(
        "same_school", F.expr("same_school != (pair_id % 5 = 0)")
    ).repartition(5)
    assert sorted(
        collect_tuples(
            train_and_score_pairs(flipped_labels_df, *record_dfs, str(tmp_path))
        )
    ) == sorted(scored_rows)


def test_learns_selectors_after_site_redesign(spark, tmp_path):
    # Synthetic schools. The last two were added after the previous crawl.
    schools = [
        (
            f"School {n}",
            f"/s/school-{n}/",
            f"{n} Oak St",
            f"555-01{n:02}",
            "K - 8",
            "Charter",
            f"Trust {n % 2}",
        )
        for n in range(10)
    ]
    card_template = (
        "<article class='card'><h2 class=title>{}</h2><a class=more href='{}'>More</a><p class='line where'>{}</p>"
        "<p class='line call'>Call: {}</p><i class=ages>{}</i><i class=kind>{}</i>"
        "<i class=owner><b>Run by:</b> {}</i></article>"
    )
    menu = "<ul class=menu><li><a href='/'>Home</a></li><li><a href='/help'>Help</a></li></ul>"
    html = f"<body>{menu}<section class=results>{''.join(card_template.format(*school) for school in schools)}</section>"
    archive_rows = [
        (1, 1, "u", at(), name, f"https://old.example{link}", *rest)
        for name, link, *rest in schools[:8]
    ]

    pages_df = make_df(spark, [(1, html), (2, None)], "page_id BIGINT, html STRING")
    records_df = extract_with_learned_selectors(
        pages_df, make_df(spark, archive_rows, "scrape_archive"), str(tmp_path)
    )
    assert_same_rows(
        records_df, [(1, n, *school) for n, school in enumerate(schools, start=1)]
    )


def test_learns_rare_and_common_layouts_and_quarantines_unrecognized_pages(
    spark, tmp_path
):
    def make_school(n):
        return (
            f"School {n}",
            f"/s/{n}/",
            f"{n} Oak St, Alton IL",
            f"555-{n}",
            "K - 8",
            "Charter",
            f"Trust {n % 2}",
        )

    def render_page(layout_id, school_ids):
        def render_card(name, link, address, *other_fields):
            values = [
                "<i></i>"
                + " ".join(f"<span>{word}</span>" for word in address.split()),
                *other_fields,
            ]
            # CSS classes map to different fields across layouts, and every third layout omits them.
            class_attrs = [
                f" class=slot{(n + layout_id) % 5}" * (layout_id % 3 > 0)
                for n in range(5)
            ]
            fields_html = "".join(
                f"<p{attribute}>{value}</p>"
                for attribute, value in zip(class_attrs, values)
            )
            return f"<div class=card><a href=/map>Map</a><b><a href={link}>{name}</a></b>{fields_html}<p>Fax: 1</p></div>"

        cards = "".join(render_card(*make_school(n)) for n in school_ids)
        return f"<main class=list{layout_id}><div class=advert><p>Enrol now</p></div>{cards}</main>"

    page_specs = [(0, [n, n + 1, 9000]) for n in range(3000)] + [
        (layout_id, [1, 2, 3, 9001]) for layout_id in range(1, 21)
    ]
    html_pages = [
        *(render_page(*spec) for spec in page_specs),
        render_page(99, [9002, 9003]),
        None,
    ]
    archive_df = make_df(
        spark,
        [(1, n, "u", at(), *make_school(n)) for n in range(3001)],
        "scrape_archive",
    )
    pages_df = make_df(
        spark, list(enumerate(html_pages)), "page_id BIGINT, html STRING"
    )

    records_df = extract_with_learned_selectors(
        pages_df, archive_df, str(tmp_path), separator=" "
    )
    expected = [
        (page_id, i + 1, *make_school(n))
        for page_id, (_, school_ids) in enumerate(page_specs)
        for i, n in enumerate(school_ids)
    ]
    assert_same_rows(records_df, expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/set_aside"), [(3020,), (3021,)])


def test_scores_match_model_probabilities_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    features_expr = (
        "transform(sequence(0, 12), place -> int(pmod(id, place + 2) = 0)) AS evidence"
    )
    features_df = spark.range(30).selectExpr(features_expr, "id % 2 = 0 AS same_school")
    model = train_match_model(features_df)
    for pair in score_pairs(features_df, model).collect():
        assert pair.score == pytest.approx(
            model.predictProbability(Vectors.dense(pair.evidence))[1]
        )


def test_pages_in_small_files_and_derived_data_are_not_broadcast(spark):
    # Synthetic schools, on pages that compress to a few kilobytes.
    schools = [
        (f"School {n}", f"/s/{n}/", f"{n} Oak St", "", "", "", "") for n in range(3)
    ]
    cards = "".join(
        "<li><a href={1}>{0}</a><p class=at>{2}</p></li>".format(*school)
        for school in schools
    )
    pages_df = make_df(
        spark,
        [(n, f"<ul class=all>{cards}</ul>") for n in range(50)],
        "page_id BIGINT, html STRING",
    )
    archive_df = make_df(
        spark,
        [(1, n, "u", at(), *school) for n, school in enumerate(schools)],
        "scrape_archive",
    )
    pages_df = materialize_as_table(pages_df)
    archive_df = materialize_as_table(archive_df)

    rules_df = learn_rules(pages_df, archive_df)
    assert "BroadcastExchange" not in get_final_plan(rules_df)
    records_df = apply_rules(pages_df, materialize_as_table(rules_df))
    (broadcast_join,) = [
        line
        for line in get_final_plan(records_df).split("\n")
        if "BroadcastHashJoin" in line
    ]
    assert "_table_design" in broadcast_join and "BuildRight" in broadcast_join
    assert_same_rows(
        records_df,
        [
            (page_id, n + 1, *school)
            for page_id in range(50)
            for n, school in enumerate(schools)
        ],
    )
