-- DuckDB's levenshtein counts bytes, so one edit is stated by cutting characters out instead.
WITH unlabelled AS (
    SELECT first_name, lower(first_name) AS a, count(*) AS n_person_months,
           row_number() OVER (ORDER BY count(*) DESC, first_name) AS name_rank
    FROM people
    WHERE label = 'unknown' AND first_name <> ''
    GROUP BY first_name
),
certain AS (
    SELECT first_name AS nearest_name, name_label AS nearest_label, lower(first_name) AS b
    FROM name_dictionary
    WHERE name_label IN ('female', 'male')
),
near AS MATERIALIZED (
    SELECT *
    FROM unlabelled JOIN certain ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
),
nearest AS (
    SELECT first_name, nearest_name, nearest_label, (a <> b)::INTEGER AS edit_distance
    FROM near
    WHERE list_bool_or([
        left(a, i) || substr(a, i + 2) IN (b, left(b, i) || substr(b, i + 2))
            OR left(b, i) || substr(b, i + 2) = a
        FOR i IN range(length(a) + 1)])
    QUALIFY row_number() OVER (PARTITION BY first_name ORDER BY a <> b, nearest_name) = 1
)
SELECT first_name, n_person_months, name_rank, nearest_name, nearest_label, edit_distance
FROM unlabelled LEFT JOIN nearest USING (first_name)
