-- approx_heavy_terms: DuckDB statement of the job's result over the source tables.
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
),
cc AS (SELECT label, count(*) AS n_docs FROM tok WHERE "set" = 'train' GROUP BY label),
tc AS (
    SELECT label, term, count(*) AS n
    FROM (SELECT label, unnest(tokens) AS term FROM tok WHERE "set" = 'train')
    WHERE term <> ''
    GROUP BY label, term
),
vsize AS (SELECT count(DISTINCT term) AS v FROM tc),
model AS (
    SELECT cc.label, cc.n_docs,
           coalesce((SELECT sum(n) FROM tc WHERE tc.label = cc.label), 0)::BIGINT AS n_tokens,
           ln(cc.n_docs / sum(cc.n_docs) OVER ()) AS log_prior,
           (SELECT v FROM vsize) AS v
    FROM cc
)
SELECT term, sum(n) / (SELECT sum(n) FROM tc) AS share_estimate
FROM tc GROUP BY term HAVING sum(n) / (SELECT sum(n) FROM tc) >= 0.001
