"""DuckDB SQL for the serving queries on new reviews and logged requests."""

from reviewmill.queries import common_sql
from reviewmill.queries.common_sql import (
    LATEST_VERSION_FILTER,
    NEW_REVIEWS,
    PARSED_REQUESTS,
    cleaned,
    scored,
    to_utc,
)

_REVIEWS_WITH_TEXT = f"SELECT * FROM ({NEW_REVIEWS}) WHERE review IS NOT NULL"

SCORE_NEW_REVIEWS = f"SELECT review_id, model_version, margin, probability, prediction FROM ({scored(NEW_REVIEWS)})"

EXPORT_MODEL_FOR_SPARK = f"SELECT review_id, model_version, margin, prediction FROM ({scored(_REVIEWS_WITH_TEXT)})"

SERVE_REQUESTS = f"""
    WITH answers AS (
        SELECT request_id, string_agg(coalesce(prediction::VARCHAR, 'null'), ',' ORDER BY record_pos) AS entries
        FROM ({scored(common_sql.REQUEST_RECORDS)}) GROUP BY request_id
    )
    SELECT request_id,
           CASE WHEN texts IS NOT NULL THEN '{{"predictions":[' || coalesce(entries, '') || ']}}' END AS response
    FROM ({PARSED_REQUESTS}) LEFT JOIN answers USING (request_id)
"""

REQUEST_RECORDS = (
    f"SELECT request_id, record_pos, review FROM ({common_sql.REQUEST_RECORDS})"
)

INVALID_REQUESTS = (
    f"SELECT request_id, body FROM ({PARSED_REQUESTS}) WHERE texts IS NULL"
)

REQUEST_HEALTH_DAILY = f"""
    SELECT {to_utc("received_at")}::DATE AS request_date, count(*) AS n_requests,
           count(*) FILTER (texts IS NULL) AS n_invalid, count(*) FILTER (len(texts) = 0) AS n_empty,
           coalesce(sum(len(texts)), 0)::BIGINT AS n_records,
           coalesce(sum(len(list_filter(texts, lambda text: text IS NULL))), 0)::BIGINT AS n_null_texts,
           coalesce(max(len(texts)), 0)::INT AS max_records
    FROM ({PARSED_REQUESTS}) GROUP BY 1
"""

PRODUCT_SENTIMENT = f"""
    SELECT product_id, count(*) AS n_reviews, count(*) FILTER (prediction = 1) AS n_positive,
           avg(probability) AS mean_probability
    FROM ({scored(_REVIEWS_WITH_TEXT)}) WHERE product_id IS NOT NULL GROUP BY ALL
"""

RAW_VS_CLEANED_SCORING = f"""
    SELECT sent.prediction AS raw_prediction, tidy.prediction AS cleaned_prediction, count(*) AS n_reviews,
           count(*) FILTER (sent.review <> tidy.review) AS n_text_changed,
           avg(abs(sent.margin - tidy.margin)) AS mean_margin_gap
    FROM ({scored(_REVIEWS_WITH_TEXT)}) AS sent
    JOIN ({scored(f"SELECT review_id, {cleaned('review')} AS review FROM ({_REVIEWS_WITH_TEXT})")}) AS tidy USING (review_id)
    GROUP BY ALL
"""

VERSION_AGREEMENT = f"""
    WITH answers AS MATERIALIZED ({scored(_REVIEWS_WITH_TEXT, versions="true")}),
    serving AS (SELECT review_id, prediction AS now FROM answers WHERE {LATEST_VERSION_FILTER})
    SELECT model_version, count(review_id) AS n_reviews, count(*) FILTER (prediction > now) AS n_to_positive,
           count(*) FILTER (prediction < now) AS n_to_negative
    FROM model_versions LEFT JOIN (SELECT * FROM answers JOIN serving USING (review_id)) USING (model_version)
    WHERE NOT {LATEST_VERSION_FILTER} GROUP BY ALL
"""
