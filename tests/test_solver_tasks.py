"""Test the partition sizes of the solver's training data. All reviews are synthetic."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from reviewmill.config import TrainingParams
from reviewmill.operators import classifier
from reviewmill.operators.features import Featurizer
from reviewmill.operators.multiclass import train_multiclass

SPLIT_BYTES = 2**18
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
TOKENS = 50


@pytest.mark.parametrize(
    ("train", "n_classes", "elastic_net"),
    [
        (classifier.train_classifier, 2, 0.0),
        (classifier.train_classifier, 2, 0.5),
        (train_multiclass, 3, 0.0),
    ],
)
def test_tokens_per_task_are_bounded_regardless_of_compression(
    spark, monkeypatch, train, n_classes, elastic_net
):
    partition_sizes = []
    original_fit = LogisticRegression.fit
    original_setting = spark.conf.get(SPLIT_SETTING)

    def record_sizes_and_fit(solver, vectors_df):
        partition_sizes.extend(
            size
            for _, size in vectors_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(solver, vectors_df)

    monkeypatch.setattr(classifier, "SOLVER_SPLIT_BYTES", SPLIT_BYTES, raising=False)
    monkeypatch.setattr(LogisticRegression, "fit", record_sizes_and_fit)
    label = (col("id") % n_classes).cast("int")
    text = concat(lit(" ".join(f"w{i}" for i in range(TOKENS))), label.cast("string"))
    train_df = spark.range(6000, numPartitions=1).select(
        text.alias("review"), label.alias("label_idx")
    )
    train(
        train_df,
        TrainingParams(num_features=256, max_iter=1, elastic_net=elastic_net),
        Featurizer([]),
    )
    assert (
        sum(partition_sizes) == 6000
        and max(partition_sizes) * TOKENS * 4 < 1.25 * SPLIT_BYTES
    )
    assert spark.conf.get(SPLIT_SETTING) == original_setting
