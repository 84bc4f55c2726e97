WITH dated AS (
    SELECT *, year(day)::INTEGER AS calendar_year
    FROM merge_applicants_hires
    JOIN readable_dates ON date_text = coalesce(deadline_text, published_until_text)
),
every_year AS (
    SELECT unnest(generate_series(min(calendar_year), max(calendar_year)))::INTEGER AS calendar_year
    FROM dated
),
summed AS (
    SELECT calendar_year, coalesce(sum(COLUMNS('_(total|women)$')), 0)::BIGINT
    FROM every_year LEFT JOIN dated USING (calendar_year)
    GROUP BY calendar_year
)
SELECT *,
       hires_total - hires_women AS hires_men,
       applicants_women / nullif(applicants_total, 0) * 100 AS pct_women_applicants,
       hires_women / nullif(hires_total, 0) * 100 AS pct_women_hires
FROM summed
