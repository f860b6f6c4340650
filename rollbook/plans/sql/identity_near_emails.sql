-- All pairs of a domain are tried. DuckDB's edit distance counts bytes, so it only narrows them down.
WITH parts AS (
    SELECT user_id, email_normalized AS email, split_part(email, '@', 1) AS box, split_part(email, '@', 2) AS domain
    FROM students
), close AS MATERIALIZED (
    SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.email AS email_a, b.email AS email_b, a.box AS x,
        b.box AS y
    FROM parts AS a JOIN parts AS b USING (domain)
    WHERE a.user_id < b.user_id AND abs(length(a.box) - length(b.box)) <= 1 AND levenshtein(a.box, b.box) <= 4
)
SELECT * EXCLUDE (x, y) FROM close
WHERE list_bool_or(list_transform(range(greatest(length(x), length(y))), lambda i: left(x, i) = left(y, i)
    AND (substr(x, i + 2) IN (substr(y, i + 2), substr(y, i + 1)) OR substr(x, i + 1) = substr(y, i + 2))))
