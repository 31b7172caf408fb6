-- list_corpus: DuckDB statement of the job's result over the source tables.
WITH docs AS (
    SELECT path,
           regexp_extract(path, '^/corpora/newswire/([^/]*)/', 1) AS "set",
           regexp_extract(path, '^/corpora/newswire/[^/]*/([^/]*)/', 1) AS label,
           regexp_extract(path, '([^/]*)$', 1) AS file_name,
           regexp_extract(path, '^/corpora/newswire/[^/]*/([^/]*)/', 1) || '/' || regexp_extract(path, '([^/]*)$', 1) AS doc_id,
           any_value(text) AS text,
           any_value(landed_at) AS landed_at
    FROM corpus_files
    WHERE regexp_full_match(path, '/corpora/newswire/(train|test)/[^/]*/[^/]*')
      AND NOT regexp_full_match(path, '.*/[._][^/]*')
    GROUP BY path
)
SELECT path, "set", label, file_name, doc_id FROM docs
