SELECT date_trunc('quarter', day)::DATE AS quarter_start,
       count(*) AS n_vacancies,
       coalesce(sum(n_total), 0)::BIGINT AS applicants_total,
       coalesce(sum(n_women), 0)::BIGINT AS applicants_women
FROM fullest_applicant_counts LEFT JOIN readable_dates ON date_text = deadline_text
GROUP BY ALL
