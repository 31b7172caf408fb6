-- read_predictions: DuckDB statement of the job's result over the source tables.
WITH l AS (
    SELECT source_file, line_no, regexp_replace(line, '\r\z', '') AS l
    FROM export_lines WHERE export = 'predictions'
)
SELECT source_file, line_no,
       regexp_extract(l, '(?s)\A(.*)\t([^\t]*)\z', 1) AS file_name,
       nullif(regexp_extract(l, '(?s)\A(.*)\t([^\t]*)\z', 2), '') AS predicted
FROM l WHERE contains(l, chr(9))
