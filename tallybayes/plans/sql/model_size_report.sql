-- model_size_report: DuckDB statement of the job's result over the source tables.
WITH parts AS (
    SELECT export, line, regexp_replace(line, '\r\z', '') AS clean FROM export_lines
    WHERE export IN ('class_sum', 'term_counts')
),
fields AS (
    SELECT export, line, regexp_extract(clean, '(?s)\A(.*)\t([0-9]+)\z', 1) AS key,
           TRY_CAST(regexp_extract(clean, '(?s)\A(.*)\t([0-9]+)\z', 2) AS BIGINT) AS n
    FROM parts
),
valid AS (
    SELECT key AS label, NULL AS term, 0 AS bytes FROM fields WHERE export = 'class_sum' AND n IS NOT NULL AND key <> ''
    UNION ALL
    SELECT key[:instr(key, ',') - 1], key[instr(key, ',') + 1:], octet_length(encode(line)) + 1
    FROM fields WHERE export = 'term_counts' AND n IS NOT NULL AND instr(key, ',') > 1 AND key[instr(key, ',') + 1:] <> ''
)
SELECT label, count(term) AS n_rows, count(DISTINCT term) AS n_terms, sum(bytes)::BIGINT AS n_bytes
FROM valid GROUP BY label
