"""Test registering, loading and comparing model versions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from reviewmill.config import TrainingParams
from reviewmill.operators.classifier import MODELS_PER_PASS, SentimentModel
from reviewmill.operators.features import Featurizer
from reviewmill.plans.layers import write_gold_from_raw
from reviewmill.plans.runs import log_registered_versions, read_run_history
from reviewmill.plans.scoring import compare_with_earlier_versions
from reviewmill.plans.training import train_evaluate_register
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.registry import ModelRegistry
from tests.support import datasets
from tests.support.frames import collect_multiset, create_df

PARAMS = TrainingParams(num_features=64, reg_param=0.5)


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry.named(spark, str(tmp_path), "tone")


@pytest.fixture
def example(spark):
    return create_df(
        spark, [(f"text {i}", i % 2) for i in range(9)], "review string, label_idx int"
    )


def model(intercept: float, stop_words=("the",)) -> SentimentModel:
    slots = np.array([3, 60])
    idf = np.array([1.5, 0.1])
    coefficients = np.array([-0.2, 1e-9])
    return SentimentModel(
        Featurizer(stop_words, 64), slots, idf, coefficients, intercept
    )


def test_registered_version_round_trips_exactly(spark, registry, example):
    original = model(1 / 3, stop_words=[])
    assert registry.register(original, PARAMS, "first", example) == 1
    loaded = ModelRegistry(spark, registry.folder).load(1)
    assert (loaded.run_name, loaded.params, loaded.model.featurizer) == (
        "first",
        PARAMS,
        original.featurizer,
    )
    assert collect_multiset(loaded.model.coefficient_table(spark)) == collect_multiset(
        original.coefficient_table(spark)
    )
    assert collect_multiset(
        registry.input_example(1)
    ).total() == 5 and collect_multiset(registry.input_example(1)) < collect_multiset(
        example
    )


def test_latest_version_is_active_and_earlier_versions_remain_loadable(
    registry, example
):
    for intercept in (1.0, 2.0):
        registry.register(model(intercept), PARAMS, "run", example)
    assert (registry.load().model.intercept, registry.load(1).model.intercept) == (
        2.0,
        1.0,
    )
    with pytest.raises(LookupError, match="no model version 3"):
        registry.load(3)


def test_failed_registration_is_ignored_and_version_number_is_not_reused(
    registry, example
):
    registry.register(model(1.0), PARAMS, "good", example)
    with pytest.raises(Exception, match="broken on purpose"):
        registry.register(
            model(2.0),
            PARAMS,
            "failed",
            example.filter("raise_error('broken on purpose') IS NULL"),
        )
    assert registry.load().run_name == "good"
    assert registry.register(model(3.0), PARAMS, "next", example) == 3
    assert len(registry.load().model.slots) == 2


def test_model_is_not_registered_when_evaluation_fails(spark, warehouse, registry):
    write_gold_from_raw(
        warehouse, {"train": create_df(spark, datasets.reviews(30, seed=5))}
    )
    warehouse.replace(
        "gold_test", create_df(spark, [("good", 1)], "review string, label_idx int")
    )
    corrupt_file = Path(urlparse(warehouse.read("gold_test").inputFiles()[0]).path)
    corrupt_file.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        train_evaluate_register(warehouse, registry, params=PARAMS)
    with pytest.raises(LookupError):
        registry.load()


def test_concurrent_registrations_get_unique_versions(registry, example):
    registry.register(model(0.0), PARAMS, "first", example)
    with ThreadPoolExecutor(3) as pool:
        models = map(model, (1.0, 2.0, 3.0))
        versions = list(
            pool.map(
                lambda new_model: registry.register(new_model, PARAMS, "run", example),
                models,
            )
        )
    assert sorted(versions) == [2, 3, 4]
    assert [registry.load(version).model.intercept for version in versions] == [
        1.0,
        2.0,
        3.0,
    ]


def test_registry_copy_preserves_versions_and_registers_independently(
    spark, odd_folder, registry, example
):
    source_registry = InputTables(spark, odd_folder).registry()
    copied_registry = source_registry.copy_to(registry.folder)
    assert copied_registry.register(model(1.0), PARAMS, "new", example) == 8
    assert [
        version.number for group in copied_registry.load_all() for version in group
    ] == [1, 2, 7, 8]
    assert (
        copied_registry.load(7).model.featurizer
        == source_registry.load().model.featurizer
    )
    with pytest.raises(FileExistsError):
        source_registry.copy_to(registry.folder)


def test_compares_and_logs_versions_across_multiple_passes(
    spark, warehouse, tmp_path, example
):
    tables = datasets.empty_tables()
    versions = range(1, MODELS_PER_PASS + 2)
    template = tables["model_versions"][0]
    tables["model_versions"] = [
        {**template, "model_version": version, "intercept": version % 2 - 0.5}
        for version in versions
    ]
    registry = ModelRegistry(spark, datasets.write(tmp_path, tables))

    changes_df = compare_with_earlier_versions(
        registry, create_df(spark, [(1, "text")], "review_id bigint, review string")
    )
    assert sorted(changes_df.collect()) == [
        (version, 1, 0, 1 - version % 2) for version in versions[:-1]
    ]
    log_registered_versions(warehouse, registry, example)
    accuracy_by_version = dict(
        read_run_history(warehouse).select("model_version", "test_accuracy").collect()
    )
    assert accuracy_by_version == {
        version: pytest.approx((5 - version % 2) / 9) for version in versions
    }
