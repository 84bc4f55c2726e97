WITH vacancy_applicants AS (
    SELECT *, date_text AS deadline_text FROM upserted_sheets WHERE sheet_kind = 'applicants'
),
vacancy_hires AS (
    SELECT *, date_text AS published_until_text FROM upserted_sheets WHERE sheet_kind = 'hires'
)
SELECT * FROM ({merge_applicants_hires})
