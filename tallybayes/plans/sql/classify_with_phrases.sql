-- classify_with_phrases: DuckDB statement of the job's result over the source tables.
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
pairs AS (
    SELECT path, tokens[i] AS x, tokens[i + 1] AS y
    FROM (SELECT path, tokens, unnest(range(1, len(tokens))) AS i FROM tok)
    WHERE tokens[i] <> '' AND tokens[i + 1] <> ''
),
cells AS (
    SELECT x, y, n, sum(n) OVER (PARTITION BY x) AS r, sum(n) OVER (PARTITION BY y) AS c, sum(n) OVER () AS total
    FROM (SELECT x, y, count(*)::DOUBLE AS n FROM pairs JOIN docs USING (path) WHERE "set" = 'train' GROUP BY x, y)
),
phrases AS (
    SELECT x, y FROM cells
    WHERE n >= 5 AND n > r * c / total
      AND 2 * (n * ln(n / (r * c / total))
               + CASE WHEN r > n THEN (r - n) * ln((r - n) / (r * (total - c) / total)) ELSE 0 END
               + CASE WHEN c > n THEN (c - n) * ln((c - n) / ((total - r) * c / total)) ELSE 0 END
               + CASE WHEN total - r - c + n > 0 THEN (total - r - c + n)
                    * ln((total - r - c + n) / ((total - r) * (total - c) / total)) ELSE 0 END) >= 10.83
),
found AS (
    SELECT path, list(x || chr(10) || y) AS added FROM pairs JOIN phrases USING (x, y) GROUP BY path
),
longer AS (
    SELECT t.* REPLACE (list_concat(t.tokens, coalesce(f.added, []::VARCHAR[])) AS tokens), coalesce(len(f.added), 0) AS n_phrases
    FROM tok t LEFT JOIN found f USING (path)
),
cc AS (SELECT label, count(*) AS n_docs FROM longer WHERE "set" = 'train' GROUP BY label),
tc AS (
    SELECT label, term, count(*) AS n
    FROM (SELECT label, unnest(tokens) AS term FROM longer WHERE "set" = 'train')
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
test_docs AS (SELECT doc_id, path, label AS folder, tokens, n_phrases FROM longer WHERE "set" = 'test'),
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
SELECT doc_id, predicted, n_phrases FROM preds JOIN test_docs USING (doc_id)
