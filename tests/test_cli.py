"""End-to-end CLI tests, from CSV ingestion to predictions. All reviews and requests are synthetic."""

from __future__ import annotations

import logging
from collections import Counter

import pytest
from pyspark.ml import PipelineModel

from reviewmill.cli import QUERIES, main
from reviewmill.operators.classifier import LabelError
from reviewmill.plans.chain import get_model_registry
from reviewmill.plans.runs import read_run_history
from reviewmill.plans.training import RELIABILITY_TABLE
from reviewmill.sources.inputs import SCHEMAS
from tests.support import datasets, plain
from tests.support.frames import collect_multiset, create_df

SPLITS = {
    "train": datasets.reviews(200, seed=11),
    "test": datasets.reviews(40, seed=12),
}


@pytest.fixture
def command(warehouse):
    def run(*args) -> None:
        main(
            [
                *map(str, args),
                "--namespace",
                warehouse.namespace,
                "--location",
                warehouse.location,
            ]
        )

    return run


@pytest.fixture
def csv_folder(tmp_path):
    for split, rows in SPLITS.items():
        (tmp_path / "csv" / split).mkdir(parents=True)
        (tmp_path / "csv" / split / "reviews.csv").write_text(
            datasets.csv_content(rows), newline=""
        )
    return tmp_path / "csv"


def test_end_to_end_from_csv_uploads_to_predictions(
    spark, warehouse, command, csv_folder, tmp_path, caplog
):
    command(
        "run", "--uploads", csv_folder, "--num-features", 1024, "--run-name", "first"
    )
    (run,) = warehouse.read("runs").collect()
    assert (run.run_name, run.model_version, run.num_features) == (
        "first",
        1,
        1024,
    ) and run.test_accuracy > 0.7
    with caplog.at_level(logging.INFO, logger="reviewmill"):
        command("runs")
    assert "test_auc_roc" in caplog.text

    body = datasets.request_body(
        "This lamp is absolutely amazing!", "Terrible kettle, completely broken"
    )
    create_df(
        spark, [(1, datasets.START, body)], SCHEMAS["scoring_requests"]
    ).write.parquet(str(tmp_path / "requests"))
    command("serve", tmp_path / "requests")
    command("stream", "responses", tmp_path / "requests", "--version", 1)
    for table in ("responses", "streamed_responses"):
        assert warehouse.read(table).collect() == [(1, '{"predictions":[1.0,0.0]}')]

    create_df(spark, [(5, "great")], "review_id bigint, review string").write.parquet(
        str(tmp_path / "reviews")
    )
    command("score", tmp_path / "reviews")
    assert collect_multiset(
        warehouse.read("review_scores"), "review_id", "model_version", "prediction"
    ) == {(5, 1, 1.0): 1}

    command("export", tmp_path / "exported")
    exported_model = PipelineModel.load(str(tmp_path / "exported" / "sentiment" / "1"))
    assert (
        exported_model.transform(spark.read.parquet(str(tmp_path / "reviews")))
        .first()
        .prediction
        == 1.0
    )


def test_loads_csv_exports_and_runs_stages_individually(warehouse, command, csv_folder):
    command("load", "--train", csv_folder / "train", "--test", csv_folder / "test")
    command("run", "--stages", "bronze")
    assert warehouse.exists("bronze_test") and not warehouse.exists("silver_test")
    command(
        "refresh",
        "--train",
        warehouse.qualified("raw_test"),
        "--test",
        warehouse.qualified("raw_train"),
    )
    assert collect_multiset(warehouse.read("gold_train"), "review", "label") == Counter(
        plain.silver(SPLITS["test"])
    )


def test_trains_named_model_on_merged_gold_tables(spark, warehouse, command, tmp_path):
    batches = [
        ("train", SPLITS["train"][:120]),
        ("train", SPLITS["train"][80:]),
        ("test", SPLITS["test"]),
    ]
    for batch_index, (split, rows) in enumerate(batches):
        create_df(spark, rows).write.parquet(str(tmp_path / str(batch_index)))
        command("merge", split, tmp_path / str(batch_index))
    command("run", "--stages", "train", "--model", "tone", "--num-features", 1024)
    assert collect_multiset(warehouse.read("runs"), "experiment", "n_train") == {
        ("tone", len(plain.silver(SPLITS["train"]))): 1
    }
    assert get_model_registry(warehouse, "tone").load().number == 1
    with pytest.raises(LookupError, match="no model version"):
        get_model_registry(warehouse).load()


def test_run_reports_missing_input_tables(command):
    with pytest.raises(LookupError, match="load raw_train and raw_test first"):
        command("run")


def test_prints_superseded_directories_except_latest(spark, warehouse, command, capsys):
    for size in range(4):
        warehouse.replace("numbers", spark.range(size))
    command("superseded", "numbers")
    assert capsys.readouterr().out.split() == warehouse.superseded("numbers")[:2]


def test_query_logs_all_result_rows(spark, odd_folder, caplog):
    with caplog.at_level(logging.INFO, logger="reviewmill"):
        main(["query", "dedup_exact_pairs", odd_folder])
    logged_rows = [
        line
        for line in caplog.text.splitlines()
        if line.startswith(("train ", "test "))
    ]
    assert (
        len(logged_rows)
        == QUERIES["dedup_exact_pairs"](spark, odd_folder).count()
        > 200
    )


def test_query_writes_all_result_rows(spark, odd_folder, tmp_path):
    main(
        ["query", "dedup_exact_pairs", odd_folder, "--output", str(tmp_path / "pairs")]
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "pairs"))
    ) == collect_multiset(QUERIES["dedup_exact_pairs"](spark, odd_folder))


def test_multiclass_end_to_end_from_semicolon_csv_to_exported_model_scoring(
    spark, warehouse, command, tmp_path
):
    for split, rows in SPLITS.items():
        third_class_rows = [
            {"review": f"unsure {split} {i}", "label": 3} for i in range(len(rows) // 4)
        ]
        (tmp_path / split).write_text(
            datasets.csv_content([*rows, *third_class_rows], delimiter=";"), newline=""
        )
    command(
        "intake",
        "--train",
        tmp_path / "train",
        "--test",
        tmp_path / "test",
        "--separator",
        ";",
        "--views",
    )
    command("run", "--stages", "gold")
    with pytest.raises(LabelError):
        command("run", "--stages", "train", "--strict-labels")
    command("multiclass", "--model", "candidate", "--num-features", 1024)
    assert collect_multiset(
        read_run_history(warehouse), "experiment", "status"
    ) == Counter([("sentiment", "failed"), ("candidate", "finished")])
    command("assess", "--model", "candidate")
    run = read_run_history(warehouse).filter("status = 'finished'").first()
    bins = warehouse.read(RELIABILITY_TABLE).collect()
    assert sum(row.n_rows * row.accuracy for row in bins) == pytest.approx(
        run.n_test * run.test_accuracy
    )

    reviews_path, export_path, scored_path = (
        str(tmp_path / name) for name in ("reviews", "exports", "scored")
    )
    create_df(
        spark, [(5, "great"), (6, "unsure")], "review_id bigint, review string"
    ).write.parquet(reviews_path)
    command("promote", "stars", "--model", "candidate")
    command("stream", "versioned-scores", reviews_path, "--model", "stars")
    command("export", export_path, "--model", "stars")
    main(
        [
            "apply",
            export_path,
            reviews_path,
            "--model",
            "stars",
            "--output",
            scored_path,
        ]
    )
    for scored_df in (
        warehouse.read("versioned_scores"),
        spark.read.parquet(scored_path),
    ):
        assert dict(scored_df.select("review_id", "prediction").collect()) == {
            5: 1.0,
            6: 2.0,
        }


def test_tune_registers_best_model(warehouse, command, csv_folder):
    command(
        "run", "--uploads", csv_folder, "--stages", "load", "bronze", "silver", "gold"
    )
    command(
        "tune", "--num-features", 1, 1024, "--folds", 2, "--max-iter", 5, "--register"
    )
    assert collect_multiset(
        warehouse.read("cross_validation"), "num_features", "is_best"
    ) == Counter([(1, False), (1024, True)])
    assert get_model_registry(warehouse).load().params.num_features == 1024
    assert collect_multiset(
        read_run_history(warehouse), "status", "num_features", "model_version"
    ) == {("finished", 1024, 1): 1}
