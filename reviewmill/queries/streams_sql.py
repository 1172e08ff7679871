"""DuckDB SQL for the streaming jobs' final output, which is independent of micro-batch boundaries and restarts."""

from reviewmill.queries.common_sql import (
    VALIDATED_UPLOADS,
    NEW_REVIEWS,
    REQUEST_RECORDS,
    gold,
    scored,
    to_utc,
)
from reviewmill.queries.serving_sql import SERVE_REQUESTS

STREAM_CSV_UPLOADS = f"""
    WITH {VALIDATED_UPLOADS}
    SELECT split_name, count(DISTINCT upload_id) AS n_files, count(*) AS n_rows,
           count(*) FILTER (label IS NULL) AS null_labels, count(*) FILTER (review IS NULL) AS null_reviews
    FROM records WHERE reason IS NULL GROUP BY ALL
"""

STREAM_BRONZE_AUDIT = f"""
    SELECT {to_utc("submitted_at")}::DATE AS submitted_date, count(*) AS n_rows,
           count(*) FILTER (label IS NULL) AS null_labels, count(*) FILTER (coalesce(review, '') = '') AS empty_reviews
    FROM new_reviews GROUP BY 1
"""

STREAM_GOLD_REFRESH = gold("new_reviews")

STREAM_SCORE_REVIEWS = f"""
    SELECT review_id, margin, probability, prediction FROM ({scored("SELECT * FROM new_reviews")})
"""

_CANARY_REVIEWS = (
    f"{NEW_REVIEWS} WHERE ('0x' || sha256(review_id::VARCHAR)[:8])::BIGINT % 100 < 10"
)

STREAM_MODEL_CANARY = f"""
    WITH scores AS MATERIALIZED ({scored(_CANARY_REVIEWS, "true")}),
    versions AS (SELECT list(model_version ORDER BY model_version DESC) AS highest FROM model_versions),
    counts AS (
        SELECT a.model_version AS live_version, b.model_version AS candidate_version, count(*) AS n_reviews,
               count(*) FILTER (a.prediction <> b.prediction) AS n_changed,
               count(*) FILTER (a.prediction <> b.prediction AND b.prediction + 1 = b.label) AS n_wins,
               count(*) FILTER (a.prediction <> b.prediction AND a.prediction + 1 = a.label) AS n_losses
        FROM scores AS a JOIN scores AS b USING (review_id), versions
        WHERE a.model_version = highest[2] AND b.model_version = highest[1] GROUP BY ALL
    )
    SELECT *, (n_wins - n_losses) / sqrt(nullif(n_wins + n_losses, 0)) AS z,
           CASE WHEN z >= 3 THEN 'better' WHEN z <= -3 THEN 'worse' ELSE 'undecided' END AS verdict
    FROM counts
"""

STREAM_SERVE_REQUESTS = SERVE_REQUESTS

STREAM_HOURLY_PREDICTIONS = f"""
    SELECT date_trunc('hour', {to_utc("received_at")}) AS hour_start, count(*) AS n_records,
           count(*) FILTER (prediction = 1) AS n_positive, count(*) FILTER (prediction = 0) AS n_negative,
           count(*) FILTER (review IS NULL) AS n_unscored
    FROM ({scored(REQUEST_RECORDS)}) GROUP BY 1
"""

STREAM_ROLLING_ACCURACY = f"""
    SELECT submitted_date - days_back::INT AS window_start, count(*) AS n_reviews,
           count(*) FILTER (is_correct) AS n_correct, n_correct / n_reviews AS accuracy
    FROM (SELECT {to_utc("submitted_at")}::DATE AS submitted_date, prediction = label - 1 AS is_correct,
                 unnest(range(7)) AS days_back
          FROM ({scored(NEW_REVIEWS)}) WHERE label IN (1, 2) AND review IS NOT NULL)
    GROUP BY 1
"""
