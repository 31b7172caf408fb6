-- read_label_pairs: DuckDB statement of the job's result over the source tables.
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
SELECT source_file, line_no, actual, predicted FROM pairs
