-- Both stored sheets after the delivered ones have been applied.
WITH delivered AS (
    SELECT lines.sheet_kind, vacancy_id, job_title, date_text, n_total, n_women
    FROM read_recruitment_sheets lines JOIN recruitment_sheets USING (sheet_id)
    WHERE vacancy_id IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY lines.sheet_kind, vacancy_id ORDER BY received_at DESC, sheet_id DESC) = 1
),
original (sheet_kind, vacancy_id, job_title, date_text, n_total, n_women) AS (
    SELECT 'applicants', vacancy_id, job_title, deadline_text, n_total, n_women
    FROM vacancy_applicants
    UNION ALL
    SELECT 'hires', vacancy_id, NULL, published_until_text, n_total, n_women FROM vacancy_hires
)
SELECT * FROM delivered
UNION ALL
SELECT * FROM original ANTI JOIN delivered USING (sheet_kind, vacancy_id)
