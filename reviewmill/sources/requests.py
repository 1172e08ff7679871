"""Parse and serialize the JSON payloads of the scoring service.

A request is ``{"dataframe_records": [{"Review": "..."}, ...]}`` and its response is
``{"predictions": [1.0, 0.0, ...]}``. Other fields, such as a placeholder label, are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

# Field names of the request and response formats. They are case-sensitive.
RECORDS_FIELD = "dataframe_records"
TEXT_FIELD = "Review"
PREDICTIONS_FIELD = "predictions"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "malformed",
}
_RECORD_SCHEMA = f"struct<{TEXT_FIELD}:string>"

# Matches an escaped backslash or either form of escaped quote in a JSON string.
_ESCAPED_QUOTE_PATTERN = r'\\\\|\\"|\\u0022'


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Add a ``texts`` column with the text of each record in ``body``, in order, or null if the body is invalid.

    A body is valid if it is a single JSON object whose records field is an array. An array element
    that is not an object with a text field yields a null text.
    """
    body, digest = col("body"), col("_seal")
    typed_texts = _extract_records(col("_typed"), digest)[TEXT_FIELD]
    # A single non-object element fails the typed parse. Only bodies that fail it are parsed again.
    fallback_texts = when(
        col("_typed.malformed").isNotNull(),
        _extract_texts_from_mixed_records(body, digest),
    )
    return (
        requests_df.withColumn("_seal", sha2(body, 256))
        .withColumn("_typed", _parse_with_sentinels(body, digest, _RECORD_SCHEMA))
        .withColumn("texts", coalesce(typed_texts, fallback_texts))
        .drop("_seal", "_typed")
    )


def format_response(predictions: Column) -> Column:
    """Serialize an array of predictions as a JSON response body."""
    return to_json(struct(predictions.alias(PREDICTIONS_FIELD)))


def parse_response(response: Column) -> Column:
    """Extract the array of predictions from a JSON response body."""
    return from_json(response, f"{PREDICTIONS_FIELD} array<double>")[PREDICTIONS_FIELD]


def _parse_with_sentinels(body: Column, digest: Column, record_type: str) -> Column:
    """Parse the body between two sentinels in an array, because ``from_json`` ignores content after the first value.

    The sentinels hold the body's digest. A body cannot contain its own digest, so it cannot forge a sentinel to
    close the array or open another.
    """
    sentinel = concat(lit('{"seal":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    schema = f"items array<struct<{RECORDS_FIELD}:array<{record_type}>, seal:string>>, malformed string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _extract_records(parsed: Column, digest: Column) -> Column:
    first, body, last = (get(parsed["items"], position) for position in range(3))
    has_valid_sentinels = (
        (array_size(parsed["items"]) == 3)
        & (first["seal"] == digest)
        & (last["seal"] == digest)
    )
    return when(parsed["malformed"].isNull() & has_valid_sentinels, body[RECORDS_FIELD])


def _extract_texts_from_mixed_records(body: Column, digest: Column) -> Column:
    """Read each array element as a JSON string, then parse it as a record and extract its text.

    A string element containing a serialized record would be mistaken for a real one. It no longer parses without its
    quotes, so a copy of the body with escaped quotes masked determines which elements are records.
    """

    def parse_elements(payload: Column) -> Column:
        return transform(
            array(_parse_with_sentinels(payload, digest, "string")),
            lambda parsed: _extract_records(parsed, digest),
        )[0]

    def extract_text(element: Column) -> Column:
        return from_json(element, f"{TEXT_FIELD} string", _STRICT_JSON_OPTIONS)[
            TEXT_FIELD
        ]

    masked_elements = parse_elements(regexp_replace(body, _ESCAPED_QUOTE_PATTERN, "_"))
    return zip_with(
        parse_elements(body),
        masked_elements,
        lambda raw, masked: when(extract_text(masked).isNotNull(), extract_text(raw)),
    )
