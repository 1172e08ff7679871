"""Score incoming reviews and JSON requests, and summarize the predictions.

Both inputs have at-least-once delivery, and rows with the same id are duplicates. Rows are scored
before they are deduplicated, so scoring keeps the input partitioning and the shuffle carries a few
numeric columns instead of the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from reviewmill.functions.measures import utc_date
from reviewmill.functions.text import normalize_text
from reviewmill.operators.classifier import (
    SentimentModel,
    predicted_class,
    add_margin_columns,
)
from reviewmill.sources.requests import format_response, parse_requests

SCORE_COLUMNS = ("margin", "probability", "prediction")


def deduplicate_reviews(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``review_id`` and the given columns, deduplicated on ``review_id``."""
    return df.select("review_id", *columns).dropDuplicates(["review_id"])


def select_distinct_texts(reviews: DataFrame) -> DataFrame:
    """Select distinct ``review_id, review`` pairs. Including the text in the grouping key avoids a sort."""
    return reviews.select("review_id", "review").distinct()


def score_reviews(
    reviews: DataFrame, model: SentimentModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Score the raw review text and return one row per ``review_id`` with the ``keep`` and score columns."""
    return deduplicate_reviews(model.predict(reviews), *keep, *SCORE_COLUMNS)


def product_sentiment(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the review count, predicted positive count and mean probability per product."""
    valid_reviews = reviews.filter(
        col("product_id").isNotNull() & col("review").isNotNull()
    )
    return (
        score_reviews(valid_reviews, model, keep=["product_id"])
        .groupBy("product_id")
        .agg(
            count("*").alias("n_reviews"),
            count_if(col("prediction") == 1).alias("n_positive"),
            avg("probability").alias("mean_probability"),
        )
    )


def measure_cleaning_impact(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Measure how predictions and margins change when text is normalized, as in training, before scoring."""
    texts = reviews.filter(col("review").isNotNull()).withColumn(
        "cleaned", normalize_text(col("review"))
    )
    # Most texts are already clean. Null them out so the second scoring pass does not hash them again.
    texts = texts.withColumn(
        "altered", when(col("cleaned") != col("review"), col("cleaned"))
    )
    scored = add_margin_columns(
        add_margin_columns(texts, {"raw_margin": model}),
        {"altered_margin": model},
        text="altered",
    )

    raw_margin = col("raw_margin")
    cleaned_margin = coalesce("altered_margin", raw_margin)
    return (
        deduplicate_reviews(scored, "raw_margin", "altered_margin")
        .groupBy(
            predicted_class(raw_margin).alias("raw_prediction"),
            predicted_class(cleaned_margin).alias("cleaned_prediction"),
        )
        .agg(
            count("*").alias("n_reviews"),
            count("altered_margin").alias("n_text_changed"),
            avg(F.abs(raw_margin - cleaned_margin)).alias("mean_margin_gap"),
        )
    )


def measure_rollback_impact(
    reviews: DataFrame,
    current_model: SentimentModel,
    candidates: Mapping[int, SentimentModel],
) -> DataFrame:
    """For each version in ``candidates``, count the current model's predictions that would flip in each direction."""
    margin_columns = {
        version: f"margin_{position}" for position, version in enumerate(candidates)
    }
    models = {
        "current": current_model,
        **{margin_columns[version]: model for version, model in candidates.items()},
    }
    margins = deduplicate_reviews(
        add_margin_columns(reviews.filter(col("review").isNotNull()), models), *models
    )

    current_prediction = predicted_class(col("current"))
    changes = [
        struct(
            lit(version).cast("bigint").alias("model_version"),
            count("*").alias("n_reviews"),
            count_if(predicted_class(col(column)) > current_prediction).alias(
                "n_to_positive"
            ),
            count_if(predicted_class(col(column)) < current_prediction).alias(
                "n_to_negative"
            ),
        )
        for version, column in margin_columns.items()
    ]
    row_type = "struct<model_version:bigint,n_reviews:bigint,n_to_positive:bigint,n_to_negative:bigint>"
    return margins.agg(
        array(*changes).cast(f"array<{row_type}>").alias("changes")
    ).select(inline("changes"))


def explode_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each request into one ``request_id, is_valid, record_pos, review`` row per record, keeping duplicates.

    A request with no records, valid or not, yields one placeholder row with a null position. Supports streaming input.
    """
    # Computing ``is_valid`` in the same ``select`` as the generator would copy the whole request onto every record.
    parsed = parse_requests(requests).withColumn("is_valid", col("texts").isNotNull())
    return parsed.select(
        "request_id",
        *keep,
        "is_valid",
        posexplode_outer("texts").alias("record_pos", "review"),
    )


def drop_placeholder_rows(exploded: DataFrame) -> DataFrame:
    """Drop the placeholder rows emitted for requests with no records."""
    return exploded.filter(col("record_pos").isNotNull())


def build_responses(requests: DataFrame, model: SentimentModel) -> DataFrame:
    """Return ``request_id, response``, with predictions in record order or a null response for an invalid body.

    Predictions are gathered with ``collect_set``, which deduplicates redeliveries in the same aggregation
    and bounds each group by the number of records in one request body.
    """
    scored = model.predict(explode_requests(requests))
    entry = when(col("record_pos").isNotNull(), struct("record_pos", "prediction"))
    per_request = scored.groupBy("request_id", "is_valid").agg(
        sort_array(collect_set(entry)).alias("entries")
    )
    response = when(col("is_valid"), format_response(col("entries.prediction")))
    return per_request.select("request_id", response.alias("response"))


def summarize_request_health(requests: DataFrame) -> DataFrame:
    """Summarize request volume, invalid and empty requests, and null texts per UTC day."""
    texts = col("texts")
    per_request = parse_requests(requests).select(
        "request_id",
        utc_date(col("received_at")).alias("request_date"),
        array_size(texts).alias("size"),
        (array_size(texts) - array_size(array_compact(texts))).alias("null_texts"),
    )
    n_records = coalesce("size", lit(0))
    return (
        per_request.dropDuplicates(["request_id"])
        .groupBy("request_date")
        .agg(
            count("*").alias("n_requests"),
            count_if(col("size").isNull()).alias("n_invalid"),
            count_if(col("size").eqNullSafe(0)).alias("n_empty"),
            F.sum(n_records).alias("n_records"),
            F.sum(coalesce("null_texts", lit(0))).alias("n_null_texts"),
            F.max(n_records).alias("max_records"),
        )
    )
