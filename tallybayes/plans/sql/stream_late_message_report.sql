-- stream_late_message_report: DuckDB statement of the job's result over the source tables.
SELECT "partition", "offset", doc_ref,
       floor((epoch_us(publish_time) - epoch_us(event_time)) / 1000000)::BIGINT AS delay_seconds
FROM doc_messages
WHERE epoch_us(publish_time) - epoch_us(event_time) > 3600000000
