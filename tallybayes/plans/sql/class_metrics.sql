-- class_metrics: DuckDB statement of the job's result over the source tables.
WITH pair_lines AS (
    SELECT source_file, line_no, regexp_replace(line, '\r\z', '') AS l
    FROM export_lines WHERE export = 'label_pairs'
),
pairs AS (
    SELECT source_file, line_no,
           regexp_extract(l, '(?s)\A([^ ]+) ([^ ]+)\z', 1) AS actual,
           regexp_extract(l, '(?s)\A([^ ]+) ([^ ]+)\z', 2) AS predicted
    FROM pair_lines WHERE regexp_full_match(l, '(?s)[^ ]+ [^ ]+')
),
labels AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs),
counts AS (
    SELECT l.label,
           count(*) FILTER (WHERE p.actual = l.label AND p.predicted = l.label) AS tp,
           count(*) FILTER (WHERE p.actual = l.label AND p.predicted <> l.label) AS fn,
           count(*) FILTER (WHERE p.actual <> l.label AND p.predicted = l.label) AS fp,
           count(*) FILTER (WHERE p.actual <> l.label AND p.predicted <> l.label) AS tn
    FROM labels l CROSS JOIN pairs p
    GROUP BY l.label
),
prf AS (
    SELECT *, tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(tp + fn, 0) AS recall
    FROM counts
)
SELECT label, tp, fn, fp, tn, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1
FROM prf
