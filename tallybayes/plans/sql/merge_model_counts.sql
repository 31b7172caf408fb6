-- merge_model_counts: DuckDB statement of the job's result over the source tables.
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
),
lines AS (
    SELECT *, regexp_replace(line, '\r\z', '') AS l FROM export_lines
),
fields AS (
    SELECT *,
           contains(l, chr(9)) AS has_tab,
           regexp_extract(l, '(?s)\A(.*)\t([^\t]*)\z', 1) AS key,
           regexp_extract(l, '(?s)\A(.*)\t([^\t]*)\z', 2) AS count_text
    FROM lines
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(count_text, '[0-9]+') THEN TRY_CAST(count_text AS BIGINT) END AS cnt,
           strpos(key, ',') AS comma,
           CASE WHEN strpos(key, ',') > 0 THEN substr(key, 1, strpos(key, ',') - 1) END AS tc_label,
           CASE WHEN strpos(key, ',') > 0 THEN substr(key, strpos(key, ',') + 1) END AS tc_term
    FROM fields
),
old_cc AS (
    SELECT key AS label, sum(cnt)::BIGINT AS n_docs FROM parsed
    WHERE export = 'class_sum' AND has_tab AND cnt IS NOT NULL AND key <> ''
    GROUP BY key
),
old_tc AS (
    SELECT tc_label AS label, tc_term AS term, sum(cnt)::BIGINT AS n FROM parsed
    WHERE export = 'term_counts' AND has_tab AND cnt IS NOT NULL AND comma > 0
      AND tc_label <> '' AND tc_term <> ''
    GROUP BY tc_label, tc_term
)
SELECT label, term, sum(n)::BIGINT AS n
FROM (SELECT label, term, n FROM old_tc UNION ALL SELECT label, term, n FROM tc)
GROUP BY label, term
