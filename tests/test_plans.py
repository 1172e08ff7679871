"""Test physical plans for scan pruning, shuffles and repeated computation."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import input_file_name, lit

from reviewmill.operators import layers, metrics, profiles, serving
from reviewmill.operators.merge import hash_raw_pair, unseen
from reviewmill.plans.layers import refresh_layers, write_gold_from_raw
from reviewmill.plans.merges import RAW_KEY, merge_into_gold, stored_keys
from reviewmill.queries import evaluation, features, uploads
from reviewmill.queries import profiles as profile_queries
from reviewmill.queries import serving as serving_queries
from reviewmill.runtime import session_settings
from reviewmill.sources.inputs import InputTables
from tests.support import datasets
from tests.support.frames import create_df, get_executed_plan, get_shuffle_row_counts


@pytest.fixture
def inputs(spark, odd_folder):
    return InputTables(spark, odd_folder)


def count_exchanges(df) -> int:
    return get_executed_plan(df).count("Exchange ")


def test_raw_to_gold_shuffles_once_and_scoring_does_not_shuffle(inputs):
    assert count_exchanges(inputs.gold("train")) == 1
    assert (
        count_exchanges(inputs.model_in_service().predict(inputs.table("new_reviews")))
        == 0
    )


def test_null_filters_are_pushed_down(inputs):
    assert "PushedFilters: [IsNotNull(review), IsNotNull(label)]" in get_executed_plan(
        inputs.gold("train")
    )


@pytest.mark.parametrize(
    "report",
    [profiles.class_balance, profiles.bucket_counts, profiles.class_length_stats],
)
def test_reports_on_stored_gold_prune_review_column(inputs, warehouse, report):
    write_gold_from_raw(warehouse, {"train": inputs.raw("train")})
    assert "review:string" not in get_executed_plan(
        report(warehouse.read("gold_train"))
    )


@pytest.mark.parametrize(
    "query",
    [
        uploads.csv_upload_audit,
        profile_queries.silver_drop_funnel,
        features.tfidf_new_reviews,
        features.slot_collisions,
        features.strongest_terms,
        evaluation.misclassified_reviews,
        evaluation.auc_roc_exact,
        serving_queries.request_health_daily,
        serving_queries.version_agreement,
    ],
)
def test_text_processing_runs_in_jvm_and_is_not_repeated_in_filters(
    spark, odd_folder, query
):
    plan = get_executed_plan(query(spark, odd_folder))
    assert not re.search(r"Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"Filter .*(UDF|regexp_|from_json|from_csv|split\()", plan)


def test_explode_prunes_source_array_and_text_columns(spark, inputs, odd_folder):
    """Keeping the source on every exploded row costs time and memory quadratic in the request, file or review size."""
    for df in (
        serving.build_responses(
            inputs.table("scoring_requests"), inputs.model_in_service()
        ),
        uploads.csv_upload_audit(spark, odd_folder),
        features.tokenize_reviews(spark, odd_folder),
        features.tfidf_new_reviews(spark, odd_folder),
        features.top_terms_per_class(spark, odd_folder),
        features.approx_vocabulary_size(spark, odd_folder),
    ):
        retained_cols = re.findall(
            r"Generate .*, \[([^\[\]]*)\], (?:true|false), \[", get_executed_plan(df)
        )
        assert not re.search(
            r"\b(texts|body|lines|content|terms|review|term_counts|features)#",
            " ".join(retained_cols),
        )
        assert "Generate " in get_executed_plan(df)


def test_duplicates_are_aggregated_map_side_before_shuffle(spark, inputs):
    num_partitions = 4
    model = inputs.model_in_service()
    duplicates_df = spark.range(0, 20_000, numPartitions=num_partitions).select(
        lit(1).alias("review_id"),
        lit(1).alias("product_id"),
        lit(1).alias("request_id"),
        lit(datasets.DUPLICATE_TEXT).alias("review"),
        lit(2).alias("label"),
        lit(1).alias("label_idx"),
        lit(datasets.request_body("good", "bad")).alias("body"),
    )
    for result_df in (
        layers.raw_to_gold(duplicates_df, "train"),
        serving.product_sentiment(duplicates_df, model),
        serving.build_responses(duplicates_df, model),
        metrics.evaluate(model.predict(duplicates_df)),
    ):
        assert 0 < max(get_shuffle_row_counts(result_df)) <= num_partitions


def test_large_batch_join_does_not_shuffle_bucketed_keys(spark, inputs, warehouse):
    refresh_layers(warehouse, inputs.link_raw_splits(warehouse))
    batch_df = inputs.raw("test").withColumn(RAW_KEY, hash_raw_pair())
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with stored_keys(warehouse, "train") as key_table, session_settings(
        spark, no_broadcast
    ):
        plan = get_executed_plan(
            unseen(batch_df, spark.table(key_table.name), RAW_KEY, max_broadcast_keys=0)
        )
    assert plan.count("Exchange ") == 1 and "Bucketed: true" in plan


def test_small_batch_lookup_uses_bucket_pruning(spark, inputs, warehouse):
    refresh_layers(warehouse, inputs.link_raw_splits(warehouse))
    batch_df = create_df(
        spark, [(datasets.DUPLICATE_TEXT, 2), ("never seen", 1)]
    ).withColumn(RAW_KEY, hash_raw_pair())
    with stored_keys(warehouse, "train") as key_table:
        new_df = unseen(batch_df, spark.table(key_table.name), RAW_KEY)
        assert re.search(
            rf"SelectedBucketsCount: [12] out of {key_table.buckets}",
            get_executed_plan(new_df),
        )
        assert [row.review for row in new_df.collect()] == ["never seen"]


def test_margin_ranking_adds_one_shuffle_without_range_partitioning(inputs):
    plan = get_executed_plan(
        metrics.evaluate(
            inputs.model_in_service().predict(
                inputs.raw("test").withColumn("label_idx", lit(1))
            )
        )
    )
    assert (
        plan.count("Exchange hashpartitioning") == 2 and "rangepartitioning" not in plan
    )


def test_prediction_and_error_samples_share_one_scan(spark, odd_folder):
    plan = get_executed_plan(evaluation.prediction_and_error_samples(spark, odd_folder))
    assert plan.count("FileScan") == 1 and "WindowGroupLimit" in plan


def test_redelivered_reviews_are_deduplicated_without_sorting(inputs):
    assert "Sort" not in get_executed_plan(
        serving.select_distinct_texts(inputs.table("new_reviews"))
    )


def test_small_merge_adds_one_file_regardless_of_shuffle_partitions(spark, warehouse):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        for seed in (1, 2):
            merge_into_gold(
                warehouse, create_df(spark, datasets.reviews(100, seed)), "train"
            )
    assert (
        warehouse.read("gold_train").select(input_file_name()).distinct().count() == 2
    )
