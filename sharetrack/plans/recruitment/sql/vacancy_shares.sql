SELECT vacancy_id, job_title, day AS closing_date,
       round_even(applicants_women / nullif(applicants_total, 0) * 100 * 100, 0) / 100
           AS pct_women_applicants,
       round_even(hires_women / nullif(hires_total, 0) * 100 * 100, 0) / 100 AS pct_women_hires
FROM merge_applicants_hires
LEFT JOIN readable_dates ON date_text = coalesce(deadline_text, published_until_text)
