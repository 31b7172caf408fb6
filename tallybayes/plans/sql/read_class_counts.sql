-- read_class_counts: DuckDB statement of the job's result over the source tables.
WITH lines AS (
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
SELECT label, n_docs FROM old_cc
