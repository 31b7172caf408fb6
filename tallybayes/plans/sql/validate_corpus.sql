-- validate_corpus: DuckDB statement of the job's result over the source tables.
WITH per_path AS (
    SELECT path, count(*) AS n_listed, bool_or(text IS NULL) AS is_null, bool_or(text = '') AS is_empty,
           string_split(regexp_replace(path, '^/corpora/newswire/(train|test)/', ''), '/') AS segs
    FROM corpus_files GROUP BY path
)
SELECT path, n_listed,
       CASE WHEN NOT (starts_with(path, '/corpora/newswire/train/') OR starts_with(path, '/corpora/newswire/test/')) THEN 'outside'
            WHEN len(segs) = 1 THEN 'unlabelled'
            WHEN len(segs) >= 3 THEN 'nested'
            WHEN starts_with(segs[2], '.') OR starts_with(segs[2], '_') THEN 'hidden'
            WHEN is_null THEN 'unreadable'
            WHEN is_empty THEN 'empty'
            ELSE 'ok' END AS status
FROM per_path
