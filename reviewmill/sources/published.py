"""Publish an MLlib pipeline, its signature and an input example for other teams, under one name and version.

    <root>/<name>/<version>/             the pipeline, readable by ``PipelineModel.load``
    <root>/<name>/<version>/example/     sample input rows, as Parquet
    <root>/<name>/<version>/signature/   the input schema, in Spark's JSON format

Reading these artifacts requires only Spark.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StringType, StructType

from reviewmill.sources.registry import EXAMPLE_ROWS, ModelVersion
from reviewmill.sources.signatures import WRONG_TYPE, Signature, SignatureError
from reviewmill.sources.spark_models import export_model
from reviewmill.sources.storage import FileStore, join

_EXAMPLE_FOLDER = "example"
_SIGNATURE_FOLDER = "signature"


def publish_model(
    version: ModelVersion,
    example_df: DataFrame,
    root: str,
    name: str,
    text: str = "review",
) -> str:
    """Publish a version with the first rows of ``example_df`` and return its path. Only the ``text`` column is required.

    Versions are immutable, so republishing one fails. Output is staged and moved into place once complete, so a
    failed attempt leaves no partial output.
    """
    spark = example_df.sparkSession
    path = join(root, name, str(version.number))
    signature = Signature.of(example_df, required=[text])
    if not isinstance(example_df.schema[text].dataType, StringType):
        raise SignatureError(
            WRONG_TYPE, text, f"the example's column {text} is not text"
        )
    file_store = FileStore(spark, root)
    if file_store.exists(path):
        raise FileExistsError(path)
    with file_store.temporary_folder(join(root, name)) as temp_folder:
        staging_path = export_model(spark, version, temp_folder, name, text)
        example_df.limit(EXAMPLE_ROWS).write.parquet(
            join(staging_path, _EXAMPLE_FOLDER)
        )
        spark.range(1, numPartitions=1).select(lit(signature.inputs.json())).write.text(
            join(staging_path, _SIGNATURE_FOLDER)
        )
        file_store.move(staging_path, path)
    return path


@dataclass(frozen=True)
class PublishedModel:
    """The published artifacts of one model version, loaded without the registry."""

    version: int
    pipeline: PipelineModel
    signature: Signature
    example: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, name: str, version: int | None = None
    ) -> PublishedModel:
        """Load the given version, or the latest fully published version by default."""
        file_store = FileStore(spark, root)
        folder = join(root, name)
        version_numbers = (
            [int(entry) for entry in file_store.names_in(folder) if entry.isdigit()]
            if version is None
            else [version]
        )
        for number in sorted(version_numbers, reverse=True):
            path = join(folder, str(number))
            if any(
                entry.startswith("part-")
                for entry in file_store.names_in(join(path, _SIGNATURE_FOLDER))
            ):
                input_schema = StructType.fromJson(
                    json.loads(
                        spark.read.text(join(path, _SIGNATURE_FOLDER)).first().value
                    )
                )
                example_df = spark.read.schema(input_schema).parquet(
                    join(path, _EXAMPLE_FOLDER)
                )
                return cls(
                    number,
                    PipelineModel.load(path),
                    Signature(input_schema),
                    example_df,
                )
        raise LookupError(
            f"no version{'' if version is None else f' {version}'} with a signature in {folder}"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Validate a batch or streaming DataFrame against the signature and add ``margin``, ``probability`` and ``prediction``.

        All three are null when the text is null. Other columns pass through, even if their names collide with
        columns used by the pipeline.
        """
        self.signature.check(df)
        text_col = self.signature.required[0].name
        input_df = df.select(
            struct("*").alias("_row"),
            coalesce(col(text_col).cast("string"), lit("")).alias(text_col),
        )
        is_binary = self.pipeline.stages[-1].interceptVector.size == 1

        def get_class_score(vector_col: str) -> Column:
            return vector_to_array(vector_col)[
                1 if is_binary else col("prediction").cast("int")
            ]

        scores = {
            "margin": get_class_score("rawPrediction"),
            "probability": get_class_score("probability"),
        }
        row = col("_row")
        for name, value in (scores | {"prediction": col("prediction")}).items():
            row = row.withField(name, when(col("_row")[text_col].isNotNull(), value))
        return (
            self.pipeline.transform(input_df).select(row.alias("_row")).select("_row.*")
        )
