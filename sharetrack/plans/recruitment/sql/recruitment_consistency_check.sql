WITH a AS (
    SELECT vacancy_id, count(*) AS n, bool_or(n_women > n_total) AS exceeds,
           bool_or(n_total IS NULL) AS has_null, max(n_total) AS people
    FROM vacancy_applicants
    GROUP BY ALL
),
h AS (
    SELECT vacancy_id, count(*) AS n, bool_or(n_women > n_total) AS exceeds, sum(n_total) AS people
    FROM vacancy_hires
    GROUP BY ALL
),
checked AS (
    SELECT coalesce(a.vacancy_id, h.vacancy_id) AS vacancy_id,
           unnest([
               CASE WHEN a.exceeds OR h.exceeds THEN 'women_exceed_total' END,
               CASE WHEN a.has_null AND a.people IS NOT NULL THEN 'null_total_wins' END,
               CASE WHEN a.n >= 1 AND h.n >= 2 THEN 'applicants_multiplied' END,
               CASE WHEN a.n IS NULL THEN 'hires_without_applicants' END,
               CASE WHEN h.people > a.people THEN 'more_hires_than_applicants' END]) AS issue,
           coalesce(a.n, 0) AS n_applicant_rows,
           coalesce(h.n, 0) AS n_hire_rows
    FROM a FULL JOIN h ON a.vacancy_id IS NOT DISTINCT FROM h.vacancy_id
)
SELECT * FROM checked WHERE issue IS NOT NULL
