-- predict_message_class: DuckDB statement of the job's result over the source tables.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_ref
                                     ORDER BY event_time DESC, publish_time DESC, "partition" DESC, "offset" DESC) AS rk
        FROM doc_messages)
    WHERE rk = 1 AND body IS NOT NULL
),
cur AS (SELECT doc_ref, label, coalesce(regexp_extract_all(body, '[^ \t\n\r\f,]+'), []::VARCHAR[]) AS tokens FROM latest),
cc AS (SELECT label, count(*) AS n_docs FROM cur WHERE label IS NOT NULL GROUP BY label),
tc AS (
    SELECT label, term, count(*) AS n
    FROM (SELECT label, unnest(tokens) AS term FROM cur WHERE label IS NOT NULL)
    WHERE term <> '' GROUP BY label, term
),
vsize AS (SELECT count(DISTINCT term) AS v FROM tc),
model AS (
    SELECT cc.label, cc.n_docs,
           coalesce((SELECT sum(n) FROM tc WHERE tc.label = cc.label), 0)::BIGINT AS n_tokens,
           ln(cc.n_docs / sum(cc.n_docs) OVER ()) AS log_prior, (SELECT v FROM vsize) AS v
    FROM cc
),
todo AS (SELECT doc_ref, tokens FROM cur WHERE label IS NULL),
ll AS (
    SELECT t.doc_ref, m.label, sum(ln((coalesce(tc.n, 0) + 1) / (m.n_tokens + m.v))) AS s
    FROM (SELECT doc_ref, unnest(tokens) AS term FROM todo) t CROSS JOIN model m
    LEFT JOIN tc ON tc.label = m.label AND tc.term = t.term
    GROUP BY t.doc_ref, m.label
),
ranked AS (
    SELECT d.doc_ref, m.label,
           row_number() OVER (PARTITION BY d.doc_ref ORDER BY m.log_prior + coalesce(ll.s, 0) DESC, m.label) AS rk
    FROM todo d CROSS JOIN model m LEFT JOIN ll ON ll.doc_ref = d.doc_ref AND ll.label = m.label
)
SELECT doc_ref, label AS predicted FROM ranked WHERE rk = 1
