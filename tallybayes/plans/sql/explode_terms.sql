-- explode_terms: DuckDB statement of the job's result over the source tables.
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
),
tok AS (
    SELECT *,
           CASE WHEN t IS NULL OR t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS tokens
    FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(text,
              '(\A|[\r\n])[ \t\r\n\f\v]*\z', ''), '\r\n|\r|\n', ',', 'g'), ',+\z', '') AS t
          FROM docs)
)
SELECT path, "set", label, pos::INTEGER AS pos, term
FROM (SELECT path, "set", label, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM tok)
