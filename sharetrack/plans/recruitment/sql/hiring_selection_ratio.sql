WITH vacancies AS (
    SELECT vacancy_id, year(day)::INTEGER AS calendar_year, job_title,
           applicants_women AS women_applied,
           applicants_total - applicants_women AS men_applied,
           sum(coalesce(hires_women, 0)) AS women_hired,
           sum(coalesce(hires_total, 0) - coalesce(hires_women, 0)) AS men_hired
    FROM merge_applicants_hires JOIN readable_dates ON date_text = deadline_text
    WHERE vacancy_id IS NOT NULL
    GROUP BY ALL
),
summed AS (
    SELECT calendar_year, job_title, count(*) AS n_vacancies, sum(COLUMNS('men_'))::BIGINT
    FROM vacancies
    WHERE women_hired BETWEEN 0 AND women_applied AND men_hired BETWEEN 0 AND men_applied
    GROUP BY calendar_year, job_title
)
SELECT *,
       (women_hired / nullif(women_applied, 0)) / (nullif(men_hired, 0) / men_applied)
           AS selection_ratio
FROM summed
