-- accuracy_summary: DuckDB statement of the job's result over the source tables.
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
preds AS (SELECT doc_id, label AS predicted FROM ranked WHERE rk = 1),
reviews AS (SELECT DISTINCT doc_path, actual, reviewed_at, reviewer FROM gold_labels),
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_path
                                     ORDER BY reviewed_at DESC, reviewer ASC, actual ASC NULLS LAST) AS rk,
                  count(*) OVER (PARTITION BY doc_path) AS n_reviews
        FROM reviews)
    WHERE rk = 1
),
pairs AS (
    SELECT p.doc_id, c.actual, p.predicted
    FROM preds p JOIN current c ON c.doc_path = '/corpora/newswire/test/' || p.doc_id
    WHERE c.actual IS NOT NULL
)
SELECT count(*) AS n_pairs, count(*) FILTER (WHERE actual = predicted) AS n_correct,
       count(*) FILTER (WHERE actual = predicted)::DOUBLE / nullif(count(*), 0) AS accuracy
FROM pairs
