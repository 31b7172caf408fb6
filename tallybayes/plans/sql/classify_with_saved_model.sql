-- classify_with_saved_model: DuckDB statement of the job's result over the source tables.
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
),
tc AS (SELECT label, term, n FROM old_tc),
model AS (
    SELECT c.label, c.n_docs,
           coalesce((SELECT sum(n) FROM old_tc t WHERE t.label = c.label), 0)::BIGINT AS n_tokens,
           ln(c.n_docs / sum(c.n_docs) OVER ()) AS log_prior,
           (SELECT count(DISTINCT term) FROM old_tc) AS v
    FROM old_cc c
),
test_docs AS (SELECT doc_id, path, label AS folder, tokens FROM tok WHERE "set" = 'test'),
test_tokens AS (SELECT doc_id, unnest(tokens) AS term FROM test_docs),
per_token AS (
    SELECT t.doc_id, m.label, ln((coalesce(tc.n, 0) + 1) / (m.n_tokens + m.v)) AS ll
    FROM test_tokens t CROSS JOIN model m
    LEFT JOIN tc ON tc.label = m.label AND tc.term = t.term
),
token_sums AS (SELECT doc_id, label, sum(ll) AS s FROM per_token GROUP BY doc_id, label),
scores AS (
    SELECT d.doc_id, m.label, m.log_prior + coalesce(ts.s, 0) AS score
    FROM test_docs d CROSS JOIN model m
    LEFT JOIN token_sums ts ON ts.doc_id = d.doc_id AND ts.label = m.label
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS rk FROM scores
),
preds AS (SELECT doc_id, label AS predicted FROM ranked WHERE rk = 1)
SELECT doc_id, predicted FROM preds
