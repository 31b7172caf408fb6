-- stream_latest_revision: DuckDB statement of the job's result over the source tables.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_ref
                                     ORDER BY event_time DESC, publish_time DESC, "partition" DESC, "offset" DESC) AS rk
        FROM doc_messages)
    WHERE rk = 1 AND body IS NOT NULL
)
SELECT doc_ref, label, body, event_time, "partition", "offset" FROM latest
