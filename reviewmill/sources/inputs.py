"""Read the input tables for the built-in queries from a folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmill.config import SPLITS
from reviewmill.operators.classifier import SentimentModel
from reviewmill.operators.features import Featurizer
from reviewmill.operators.layers import raw_to_gold, select_training
from reviewmill.sources.registry import ModelRegistry
from reviewmill.sources.storage import FileStore, join
from reviewmill.sources.warehouse import Warehouse

SCHEMAS = {
    "reviews_train": "review string, label bigint",
    "reviews_test": "review string, label bigint",
    "review_uploads": "upload_id bigint, split_name string, uploaded_at timestamp, content string",
    "review_exports": "export_id bigint, split_name string, content string",
    "new_reviews": "review_id bigint, product_id bigint, submitted_at timestamp, review string, label bigint",
    "scoring_requests": "request_id bigint, received_at timestamp, body string",
    "stop_words": "word string",
}


class InputTables:
    """Reader for a folder containing the tables in ``SCHEMAS`` and a model registry."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, table_name: str) -> str:
        return join(self.folder, f"{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a Spark job for schema inference."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def raw(self, split: str) -> DataFrame:
        return self.table(f"reviews_{split}")

    def raw_splits(self) -> dict[str, DataFrame]:
        return {split: self.raw(split) for split in SPLITS}

    def gold(self, split: str) -> DataFrame:
        """Return the gold layer of a split, computed in one plan without materializing intermediate layers."""
        return raw_to_gold(self.raw(split), split)

    def gold_splits(self) -> dict[str, DataFrame]:
        return {split: self.gold(split) for split in SPLITS}

    def labelled(self, split: str) -> DataFrame:
        """Return the cleaned text and class label for the rows of a split that the classifier can use."""
        return select_training(self.gold(split))

    def link_raw_splits(self, warehouse: Warehouse) -> dict[str, str]:
        """Register both raw splits in a warehouse without copying data, and return their qualified table names."""
        file_store = FileStore(self.spark, self.folder)
        for split, df in self.raw_splits().items():
            warehouse.link(
                f"raw_{split}",
                file_store.qualify(self.path(f"reviews_{split}")),
                df.schema,
                "parquet",
            )
        return {split: warehouse.qualified(f"raw_{split}") for split in SPLITS}

    def featurizer(self) -> Featurizer:
        return Featurizer.from_table(self.table("stop_words"))

    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.folder)

    def model_in_service(self) -> SentimentModel:
        return self.registry().load().model
