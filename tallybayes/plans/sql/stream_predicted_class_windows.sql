-- stream_predicted_class_windows: DuckDB statement of the job's result over the source tables.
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
msgs AS (
    SELECT "partition", "offset", doc_ref, event_time, coalesce(regexp_extract_all(body, '[^ \t\n\r\f,]+'), []::VARCHAR[]) AS tokens
    FROM (SELECT * FROM doc_messages WHERE body IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY doc_ref, event_time, label, body
                                     ORDER BY publish_time, "partition", "offset") = 1)
),
msg_tokens AS (SELECT "partition", "offset", unnest(tokens) AS term FROM msgs),
msg_ll AS (
    SELECT t."partition", t."offset", m.label, sum(ln((coalesce(tc.n, 0) + 1) / (m.n_tokens + m.v))) AS s
    FROM msg_tokens t CROSS JOIN model m
    LEFT JOIN tc ON tc.label = m.label AND tc.term = t.term
    GROUP BY t."partition", t."offset", m.label
),
msg_ranked AS (
    SELECT d."partition", d."offset", d.doc_ref, d.event_time, m.label,
           row_number() OVER (PARTITION BY d."partition", d."offset"
                              ORDER BY m.log_prior + coalesce(l.s, 0) DESC, m.label) AS rk
    FROM msgs d CROSS JOIN model m
    LEFT JOIN msg_ll l ON l."partition" = d."partition" AND l."offset" = d."offset" AND l.label = m.label
)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, label AS predicted, count(*) AS n
FROM msg_ranked WHERE rk = 1 GROUP BY ALL
