-- evaluate_single_class: DuckDB statement of the job's result over the source tables.
WITH pair_lines AS (
    SELECT source_file, line_no, regexp_replace(line, '\r\z', '') AS l
    FROM export_lines WHERE export = 'label_pairs'
),
pairs AS (
    SELECT source_file, line_no,
           regexp_extract(l, '(?s)\A([^ ]+) ([^ ]+)\z', 1) AS actual,
           regexp_extract(l, '(?s)\A([^ ]+) ([^ ]+)\z', 2) AS predicted
    FROM pair_lines WHERE regexp_full_match(l, '(?s)[^ ]+ [^ ]+')
)
SELECT 'CANA' AS label,
       count(*) FILTER (WHERE actual = 'CANA' AND predicted = 'CANA') AS tp,
       count(*) FILTER (WHERE actual = 'CANA' AND predicted <> 'CANA') AS fn,
       count(*) FILTER (WHERE actual <> 'CANA' AND predicted = 'CANA') AS fp,
       count(*) FILTER (WHERE actual <> 'CANA' AND predicted <> 'CANA') AS tn,
       tp::DOUBLE / nullif(tp + fp, 0) AS precision,
       tp::DOUBLE / nullif(tp + fn, 0) AS recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1
FROM pairs
