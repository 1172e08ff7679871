"""DuckDB SQL for the queries on uploaded CSV files."""

from reviewmill.queries.common_sql import VALIDATED_UPLOADS

CSV_UPLOAD_AUDIT = f"""
    WITH {VALIDATED_UPLOADS}
    SELECT upload_id, files.split_name, status,
           count(line) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected
    FROM files LEFT JOIN records USING (upload_id) GROUP BY ALL
"""

CSV_UPLOAD_LOAD = f"""
    WITH {VALIDATED_UPLOADS}
    SELECT upload_id, split_name, review, label FROM records WHERE reason IS NULL
"""

CSV_UPLOAD_REJECTS = f"""
    WITH {VALIDATED_UPLOADS}
    SELECT upload_id, split_name, record_pos, reason, line AS rejected FROM records WHERE reason IS NOT NULL
    UNION ALL SELECT upload_id, split_name, NULL, status, lines[1] FROM files WHERE status <> 'ok'
"""
