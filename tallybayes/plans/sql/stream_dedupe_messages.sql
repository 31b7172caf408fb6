-- stream_dedupe_messages: DuckDB statement of the job's result over the source tables.
SELECT doc_ref, event_time, label, body,
       arg_min("partition", (publish_time, "partition", "offset")) AS "partition",
       arg_min("offset", (publish_time, "partition", "offset")) AS "offset",
       count(*) AS n_copies
FROM doc_messages
GROUP BY doc_ref, event_time, label, body
