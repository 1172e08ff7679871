"""A registry of versioned classifiers, stored as plain Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from functools import cached_property, partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc, inline, lit
from pyspark.sql.types import StructType

from reviewmill.config import DEFAULT_MODEL_NAME, DEFAULT_NUM_FEATURES, TrainingParams
from reviewmill.operators.classifier import MODELS_PER_PASS, SentimentModel
from reviewmill.operators.features import Featurizer
from reviewmill.operators.multiclass import MulticlassModel
from reviewmill.runtime import create_local_dataframe, run_concurrently
from reviewmill.sources.storage import FileStore, join

VERSIONS_TABLE = "model_versions"
WEIGHTS_TABLE = "model_weights"
STOP_WORDS_TABLE = "stop_words"
EXAMPLE_ROWS = 5

_WITHDRAWALS_FOLDER = "withdrawals"

_SCHEMAS = {
    VERSIONS_TABLE: """
        model_version bigint, run_name string, registered_at timestamp, num_features int, max_iter int,
        reg_param double, elastic_net double, min_doc_freq int, intercept double,
        featurizer struct<stop_words: array<string>, num_features: int>,
        input_example array<struct<review: string, label_idx: int>>,
        classes array<struct<label_idx: int, intercept: double>>
    """,
    WEIGHTS_TABLE: "model_version bigint, slot bigint, idf double, coefficient double, class_coefficients array<double>",
    STOP_WORDS_TABLE: "word string",
}


@dataclass(frozen=True)
class ModelVersion:
    """A registered model and the metadata of its training run."""

    number: int
    run_name: str
    params: TrainingParams
    model: SentimentModel | MulticlassModel


class ModelRegistry:
    """Stores all versions of one model in a folder. The active version is the latest one that is not withdrawn.

    ``model_versions.parquet`` has one row per version and ``model_weights.parquet`` one row per version
    and weighted hash bucket (``slot``). A version registered here stores its own stop words and feature
    count, so it scores identically wherever it is loaded. A version without that metadata falls back to
    the default feature count and the folder's ``stop_words.parquet``. A multiclass version has ``classes``
    and ``class_coefficients`` instead of ``intercept`` and ``coefficient``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.name = folder.rstrip("/").rpartition("/")[2]

    @classmethod
    def named(
        cls, spark: SparkSession, root: str, name: str = DEFAULT_MODEL_NAME
    ) -> ModelRegistry:
        """Return the registry for the named model under ``root``."""
        return cls(spark, join(root, name))

    def versions(self) -> DataFrame:
        """Return one row per version with its run name, parameters, intercept and input example."""
        return self._read(VERSIONS_TABLE)

    def input_example(self, number: int) -> DataFrame:
        """Return the sample training rows stored with a version to illustrate its expected input."""
        return (
            self.versions()
            .filter(col("model_version") == number)
            .select(inline("input_example"))
        )

    def number_in_service(self) -> int:
        """Return the latest version number that is not withdrawn, without reading any weights."""
        latest_number = self._highest(excepted=self.withdrawn())
        if latest_number is None:
            raise LookupError(f"no model version has been registered in {self.folder}")
        return latest_number

    def load(self, number: int | None = None) -> ModelVersion:
        """Load the given version, or the active version by default."""
        if not self._has(VERSIONS_TABLE):
            raise LookupError(f"no model version has been registered in {self.folder}")
        version_col = col("model_version")
        candidates_df = self.versions().filter(
            ~version_col.isin(self.withdrawn())
            if number is None
            else version_col == number
        )
        version_rows = (
            candidates_df.drop("input_example").orderBy(desc("model_version")).take(1)
        )
        if not version_rows:
            raise LookupError(
                f"no model version{'' if number is None else f' {number}'} in {self.folder}"
            )
        return self._with_weights(version_rows)[0]

    def load_all(self) -> Iterator[list[ModelVersion]]:
        """Yield all versions in ascending order, in batches small enough to score in one pass."""
        sorted_df = self.versions().drop("input_example").orderBy("model_version")
        batch = sorted_df.take(MODELS_PER_PASS)
        while batch:
            yield self._with_weights(batch)
            remaining_df = sorted_df.filter(
                col("model_version") > batch[-1].model_version
            )
            batch = (
                remaining_df.take(MODELS_PER_PASS)
                if len(batch) == MODELS_PER_PASS
                else []
            )

    def register(
        self,
        model: SentimentModel | MulticlassModel,
        params: TrainingParams,
        run_name: str,
        example: DataFrame,
    ) -> int:
        """Store a model as the next version, with the first rows of ``example``, and return the version number."""
        number = self._claim_next_number()
        self._store(ModelVersion(number, run_name, params, model), example)
        return number

    def promote(self, source: ModelRegistry, number: int) -> None:
        """Copy a version from another registry, such as staging, and make it active under the same number."""
        version = source.load(number)
        latest_number = self._highest()
        if (latest_number is not None and latest_number >= number) or not self._claim(
            number
        ):
            raise ValueError(
                f"{self.folder} already has version {number} or a higher one"
            )
        self._store(version, source.input_example(number))

    def withdraw(self, number: int) -> None:
        """Roll back a version. It is no longer served, but can still be loaded by its number.

        At least one version must remain available for serving. This operation is idempotent.
        """
        if self._highest(excepted=[*self.withdrawn(), number]) is None:
            raise ValueError(
                f"without version {number}, {self.folder} would have none in service"
            )
        self._set_withdrawn(number, True)

    def reinstate(self, number: int) -> None:
        """Undo a withdrawal. The version becomes active again unless a newer version supersedes it."""
        self._set_withdrawn(number, False)

    def withdrawn(self) -> list[int]:
        """Return the currently withdrawn version numbers in ascending order."""
        ever_withdrawn = map(
            int, self._files.names_in(join(self.folder, _WITHDRAWALS_FOLDER))
        )
        return sorted(number for number in ever_withdrawn if self._changes(number) % 2)

    def copy_to(self, folder: str) -> ModelRegistry:
        """Copy all versions to a new registry, preserving the active version."""
        target = ModelRegistry(self.spark, folder)
        if target._has(VERSIONS_TABLE):
            raise FileExistsError(f"{folder} already holds a registry")
        tables = [
            table for table in (WEIGHTS_TABLE, STOP_WORDS_TABLE) if self._has(table)
        ]
        run_concurrently(
            self.spark,
            [
                partial(target._write, table, "copied", self._read(table))
                for table in tables
            ],
        )
        for number in self.withdrawn():
            target._note_change(number)
        target._write(VERSIONS_TABLE, "copied", self.versions())
        return target

    @cached_property
    def _files(self) -> FileStore:
        return FileStore(self.spark, self.folder)

    @cached_property
    def _standard_featurizer(self) -> Featurizer:
        return Featurizer.from_table(self._read(STOP_WORDS_TABLE))

    def _store(self, version: ModelVersion, example: DataFrame) -> None:
        """Write a version's weights and metadata. The version row is written last, so any visible version is complete."""
        model = version.model
        subfolder = f"v{version.number}"
        metadata = {
            "model_version": version.number,
            "run_name": version.run_name,
            **asdict(version.params),
        }
        weights = {"slot": model.slots.astype(np.int64), "idf": model.idf}
        if isinstance(model, MulticlassModel):
            metadata["classes"] = list(zip(model.classes, model.intercepts.tolist()))
            weights["class_coefficients"] = pa.array(
                model.coefficients.T.tolist(), pa.list_(pa.float64())
            )
        else:
            metadata["intercept"], weights["coefficient"] = (
                model.intercept,
                model.coefficients,
            )

        version_col = lit(version.number).cast("bigint").alias("model_version")
        weights_df = self.spark.createDataFrame(pa.table(weights)).select(
            version_col, "*"
        )
        _, example_rows = run_concurrently(
            self.spark,
            [
                partial(self._write, WEIGHTS_TABLE, subfolder, weights_df.coalesce(1)),
                partial(example.select("review", "label_idx").take, EXAMPLE_ROWS),
            ],
        )
        metadata |= {
            "featurizer": asdict(model.featurizer),
            "input_example": [row.asDict() for row in example_rows],
        }
        version_df = create_local_dataframe(
            self.spark, [metadata], StructType.fromDDL(_SCHEMAS[VERSIONS_TABLE])
        ).coalesce(1)
        self._write(
            VERSIONS_TABLE,
            subfolder,
            version_df.withColumn("registered_at", current_timestamp()),
        )

    def _with_weights(self, version_rows: Sequence[Row]) -> list[ModelVersion]:
        # Tokens only hash to slots below the feature count, so filtering on it bounds the rows collected per version.
        feature_counts = {
            row.model_version: _get_num_features(row) for row in version_rows
        }
        version_col = col("model_version")
        slot_col = col("slot")
        predicate = reduce(
            or_,
            (
                (version_col == number) & slot_col.between(0, count - 1)
                for number, count in feature_counts.items()
            ),
        )
        weights, featurizers = run_concurrently(
            self.spark,
            [
                self._read(WEIGHTS_TABLE).filter(predicate).toArrow,
                lambda: list(map(self._featurizer_of, version_rows)),
            ],
        )
        versions = []
        for row, featurizer in zip(version_rows, featurizers):
            version_weights = weights.filter(
                pc.field("model_version") == row.model_version
            ).sort_by("slot")
            params = TrainingParams(
                **{field.name: row[field.name] for field in fields(TrainingParams)}
            )
            versions.append(
                ModelVersion(
                    row.model_version,
                    row.run_name,
                    params,
                    _build_model(row, featurizer, version_weights),
                )
            )
        return versions

    def _featurizer_of(self, version_row: Row) -> Featurizer:
        return (
            Featurizer(*version_row.featurizer)
            if version_row.featurizer
            else self._standard_featurizer
        )

    def _highest(self, excepted: Sequence[int] = ()) -> int | None:
        if not self._has(VERSIONS_TABLE):
            return None
        candidates_df = (
            self.versions()
            .select("model_version")
            .filter(~col("model_version").isin(list(excepted)))
        )
        latest_row = candidates_df.orderBy(desc("model_version")).first()
        return latest_row and latest_row.model_version

    def _set_withdrawn(self, number: int, is_withdrawn: bool) -> None:
        if (
            not self._has(VERSIONS_TABLE)
            or self.versions().filter(col("model_version") == number).isEmpty()
        ):
            raise LookupError(f"no model version {number} in {self.folder}")
        if (number in self.withdrawn()) != is_withdrawn:
            self._note_change(number)

    def _changes(self, number: int) -> int:
        """Count a version's withdrawals and reinstatements. Each adds one marker, and markers are append-only."""
        return len(
            self._files.names_in(join(self.folder, _WITHDRAWALS_FOLDER, str(number)))
        )

    def _note_change(self, number: int) -> None:
        self._files.make_folder(
            join(
                self.folder,
                _WITHDRAWALS_FOLDER,
                str(number),
                str(self._changes(number)),
            )
        )

    def _claim_next_number(self) -> int:
        number = (self._highest() or 0) + 1
        while not self._claim(number):
            number += 1
        return number

    def _claim(self, number: int) -> bool:
        """Try to reserve a version number and return whether it succeeded.

        Numbers are never reused, so orphaned weights from a failed registration cannot end up in another version.
        """
        return self._files.claim(join(self.folder, "claims", f"v{number}"))

    def _path(self, table: str) -> str:
        return join(self.folder, f"{table}.parquet")

    def _has(self, table: str) -> bool:
        return self._files.exists(self._path(table))

    def _read(self, table: str) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMAS[table])
            .option("recursiveFileLookup", True)
            .parquet(self._path(table))
        )

    def _write(self, table: str, subfolder: str, df: DataFrame) -> None:
        df.write.parquet(join(self._path(table), subfolder))


def _build_model(
    version_row: Row, featurizer: Featurizer, weights: pa.Table
) -> SentimentModel | MulticlassModel:
    slots = weights["slot"].to_numpy()
    idf = weights["idf"].to_numpy()
    if version_row.classes is None:
        return SentimentModel(
            featurizer,
            slots,
            idf,
            weights["coefficient"].to_numpy(),
            version_row.intercept,
        )
    classes, intercepts = zip(*version_row.classes)
    coefficients = (
        pc.list_flatten(weights["class_coefficients"])
        .to_numpy()
        .reshape(len(slots), len(classes))
    )
    return MulticlassModel(
        featurizer, classes, slots, idf, coefficients.T, np.array(intercepts)
    )


def _get_num_features(version_row: Row) -> int:
    return (
        version_row.featurizer.num_features
        if version_row.featurizer
        else DEFAULT_NUM_FEATURES
    )
