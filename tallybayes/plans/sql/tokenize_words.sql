-- tokenize_words: DuckDB statement of the job's result over the source tables.
SELECT "partition", "offset", coalesce(regexp_extract_all(body, '[^ \t\n\r\f,]+'), []::VARCHAR[]) AS tokens FROM doc_messages
