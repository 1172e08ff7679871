"""Input signatures for published models, used to reject incompatible schemas before any data is read."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

MISSING_COLUMN = "missing_column"
AMBIGUOUS_COLUMN = "ambiguous_column"
WRONG_TYPE = "wrong_type"

_REQUIRED_METADATA_KEY = "required"


class SignatureError(ValueError):
    """Raised on a signature mismatch. ``verdict`` is the error code and ``column`` is the offending column."""

    def __init__(self, verdict: str, column: str, message: str):
        super().__init__(message)
        self.verdict = verdict
        self.column = column


@dataclass(frozen=True)
class Signature:
    """The schema of a model's input example. Each field's metadata records whether it is required for scoring."""

    inputs: StructType

    @classmethod
    def of(cls, example_df: DataFrame, required: Collection[str]) -> Signature:
        """Infer a signature from the schema of ``example_df``, which must contain the required columns."""
        if missing_cols := sorted(set(required) - set(example_df.columns)):
            raise SignatureError(
                MISSING_COLUMN,
                missing_cols[0],
                f"the example has no column {missing_cols[0]}",
            )
        input_schema = StructType()
        for field in example_df.schema:
            input_schema.add(
                field.name,
                field.dataType,
                metadata={_REQUIRED_METADATA_KEY: field.name in required},
            )
        return cls(input_schema)

    @property
    def required(self) -> list[StructField]:
        return [
            field for field in self.inputs if field.metadata[_REQUIRED_METADATA_KEY]
        ]

    def check(self, df: DataFrame) -> None:
        """Raise a ``SignatureError`` unless each required column appears exactly once with the expected type.

        Accepts batch and streaming DataFrames. Name matching follows ``spark.sql.caseSensitive``. Column order and
        extra columns are ignored.
        """
        normalize_name = (
            str
            if df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
            else str.lower
        )
        for required_field in self.required:
            name, expected_type = required_field.name, required_field.dataType
            actual_types = [
                field.dataType
                for field in df.schema
                if normalize_name(field.name) == normalize_name(name)
            ]
            error_prefix = f"the model needs one column {name} of type {expected_type.simpleString()}"
            if not actual_types:
                raise SignatureError(
                    MISSING_COLUMN,
                    name,
                    f"{error_prefix}, but the table has only {df.columns}",
                )
            if len(actual_types) > 1:
                raise SignatureError(
                    AMBIGUOUS_COLUMN,
                    name,
                    f"{error_prefix}, but the table has {len(actual_types)} of that name",
                )
            if _normalize_type(actual_types[0]) != _normalize_type(expected_type):
                raise SignatureError(
                    WRONG_TYPE,
                    name,
                    f"{error_prefix}, but in the table it is {actual_types[0].simpleString()}",
                )

    def __str__(self) -> str:
        return ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.inputs
        )


def _normalize_type(data_type: DataType) -> str:
    """Return the type name, mapping all string types to ``string`` regardless of length or collation."""
    return (
        "string"
        if isinstance(data_type, StringType | CharType | VarcharType)
        else data_type.simpleString()
    )
