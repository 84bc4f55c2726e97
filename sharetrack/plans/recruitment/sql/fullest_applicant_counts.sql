-- The one applicants row that counts for each vacancy.
SELECT *
FROM (
    SELECT * REPLACE (nullif(job_title, '') AS job_title,
                      nullif(deadline_text, '') AS deadline_text)
    FROM vacancy_applicants
)
QUALIFY row_number() OVER (
    PARTITION BY vacancy_id
    ORDER BY n_total DESC NULLS FIRST, n_women DESC NULLS FIRST,
             deadline_text DESC NULLS FIRST, job_title DESC NULLS FIRST) = 1
