SELECT a.vacancy_id, a.job_title, deadline_text,
       a.n_total AS applicants_total, a.n_women AS applicants_women,
       nullif(published_until_text, '') AS published_until_text,
       h.n_total AS hires_total, h.n_women AS hires_women
FROM fullest_applicant_counts a
LEFT JOIN vacancy_hires h ON a.vacancy_id IS NOT DISTINCT FROM h.vacancy_id
