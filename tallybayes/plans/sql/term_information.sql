-- term_information: DuckDB statement of the job's result over the source tables.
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
train AS (SELECT path, label, tokens FROM tok WHERE "set" = 'train'),
held AS (SELECT DISTINCT path, label, unnest(tokens) AS term FROM train),
terms AS (SELECT term, count(*) AS n_docs FROM held WHERE term <> '' GROUP BY term),
classes AS (SELECT label, count(*) AS n_class, sum(count(*)) OVER () AS n_all FROM train GROUP BY label),
both_ways AS (
    SELECT t.term, t.n_docs, c.n_all, c.n_class, x.holds,
           CASE WHEN x.holds THEN coalesce(h.n, 0) ELSE c.n_class - coalesce(h.n, 0) END AS n,
           CASE WHEN x.holds THEN t.n_docs ELSE c.n_all - t.n_docs END AS n_side
    FROM terms t CROSS JOIN classes c CROSS JOIN (VALUES (true), (false)) x(holds)
    LEFT JOIN (SELECT label, term, count(*) AS n FROM held GROUP BY label, term) h
        ON h.label = c.label AND h.term = t.term
)
SELECT term, n_docs,
       coalesce(sum(n / n_all * ln(n / n_all / (n_side / n_all * (n_class / n_all)))) FILTER (n > 0), 0) AS information
FROM both_ways GROUP BY term, n_docs
