"""Test models published with a signature and an input example."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit, raise_error

from reviewmill.sources.inputs import InputTables
from reviewmill.sources.published import PublishedModel, publish_model
from reviewmill.sources.signatures import SignatureError
from tests.support.frames import collect_multiset, create_df

SCORE_COLUMNS = ("margin", "probability", "prediction")


@pytest.fixture(scope="module")
def inputs(spark, odd_folder):
    return InputTables(spark, odd_folder)


@pytest.fixture(scope="module")
def root(inputs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("published")
    publish_model(
        inputs.registry().load(), inputs.labelled("train"), str(folder), "tone"
    )
    return folder


@pytest.fixture(scope="module")
def published(spark, root):
    return PublishedModel.load(spark, str(root), "tone")


def test_published_artifacts_round_trip_and_load_with_plain_spark(
    spark, inputs, root, published
):
    assert (published.version, str(published.signature)) == (
        7,
        "review string, label_idx int",
    )
    assert collect_multiset(published.example).total() == 5 and collect_multiset(
        published.example
    ) < collect_multiset(inputs.labelled("train"))
    example_df = spark.read.parquet(str(root / "tone" / "7" / "example"))
    assert (
        PipelineModel.load(str(root / "tone" / "7")).transform(example_df).count() == 5
    )


def test_scores_match_library_model_regardless_of_extra_columns(inputs, published):
    reviews_df = inputs.table("new_reviews")
    extra_cols = {
        name: lit("mine")
        for name in ("label_idx", "tokens", "features", "_row", "a.b", "prediction")
    }
    input_df = reviews_df.withColumnRenamed("review", "REVIEW").withColumns(extra_cols)
    scored_df = published.score(input_df)
    assert scored_df.columns == [*input_df.columns, "margin", "probability"]
    assert set(collect_multiset(scored_df, "tokens", "features", "_row")) == {
        ("mine",) * 3
    }
    expected = (
        inputs.model_in_service().predict(reviews_df).select(*SCORE_COLUMNS).collect()
    )
    assert (None,) * 3 in expected
    assert [tuple(row) for row in scored_df.select(*SCORE_COLUMNS).collect()] == [
        pytest.approx(tuple(row)) for row in expected
    ]


@pytest.mark.parametrize(
    ("columns", "verdict"),
    [
        (["id AS label_idx"], "missing_column"),
        (["id AS review"], "wrong_type"),
        (["binary('a') AS review"], "wrong_type"),
        (["array('a') AS review"], "wrong_type"),
        (["'a' AS review", "'b' AS Review"], "ambiguous_column"),
    ],
)
def test_schema_mismatch_raises_error_with_column_name(
    spark, published, columns, verdict
):
    with pytest.raises(
        SignatureError, match="column review of type string"
    ) as exc_info:
        published.score(spark.range(1).selectExpr(*columns))
    assert (exc_info.value.verdict, exc_info.value.column) == (verdict, "review")


def test_accepts_collated_strings_and_streaming_input(spark, published):
    assert (
        published.score(spark.sql("SELECT 'Good' COLLATE UTF8_LCASE AS review"))
        .first()
        .prediction
        == 1.0
    )
    assert published.score(
        spark.readStream.format("rate").load().selectExpr("string(value) AS review")
    ).isStreaming


def test_signature_is_inferred_from_input_example(spark, inputs, tmp_path):
    example_df = create_df(spark, [], "stars tinyint, body string")
    publish_model(
        inputs.registry().load(), example_df, str(tmp_path), "tone", text="body"
    )
    published = PublishedModel.load(spark, str(tmp_path), "tone", 7)
    assert str(published.signature) == "stars tinyint, body string"
    assert published.score(spark.sql("SELECT 'bad' AS body")).first().prediction == 0.0
    with pytest.raises(SignatureError, match="no column review"):
        publish_model(inputs.registry().load(), example_df, str(tmp_path), "other")


def test_incomplete_versions_are_ignored_and_overwrites_are_rejected(
    spark, inputs, root
):
    version = inputs.registry().load()
    with pytest.raises(FileExistsError):
        publish_model(version, inputs.labelled("train"), str(root), "tone")
    failing_df = spark.range(1).select(
        raise_error("broken on purpose").cast("string").alias("review")
    )
    with pytest.raises(PySparkException):
        publish_model(replace(version, number=8), failing_df, str(root), "tone")
    assert not (root / "tone" / "8").exists()

    shutil.copytree(
        root / "tone" / "7",
        root / "tone" / "10",
        ignore=shutil.ignore_patterns("signature"),
    )
    assert PublishedModel.load(spark, str(root), "tone").version == 7
    with pytest.raises(LookupError, match="no version 10"):
        PublishedModel.load(spark, str(root), "tone", 10)
