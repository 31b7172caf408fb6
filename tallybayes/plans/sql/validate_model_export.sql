-- validate_model_export: DuckDB statement of the job's result over the source tables.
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
)
SELECT line_id, export, source_file, line_no, reason FROM (
    SELECT *, CASE WHEN regexp_full_match(l, '\s*') THEN 'blank'
                   WHEN NOT has_tab THEN 'no_tab'
                   WHEN NOT regexp_full_match(count_text, '[0-9]+') OR TRY_CAST(count_text AS BIGINT) IS NULL THEN 'bad_count'
                   WHEN export = 'term_counts' AND strpos(key, ',') = 0 THEN 'no_comma'
                   WHEN (CASE WHEN export = 'term_counts' THEN substr(key, 1, strpos(key, ',') - 1) ELSE key END) = '' THEN 'empty_label'
                   WHEN export = 'term_counts' AND substr(key, strpos(key, ',') + 1) = '' THEN 'empty_term'
              END AS reason
    FROM fields WHERE export IN ('class_sum', 'term_counts'))
WHERE reason IS NOT NULL
