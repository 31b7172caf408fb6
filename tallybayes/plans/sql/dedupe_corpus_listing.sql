-- dedupe_corpus_listing: DuckDB statement of the job's result over the source tables.
SELECT path, any_value(modified) AS modified, any_value(landed_at) AS landed_at,
       any_value(length) AS length, any_value(text) AS text, count(*) AS n_copies
FROM corpus_files GROUP BY path
