WITH newest AS (
    SELECT n_total, n_women, pct_women
    FROM company_comparison JOIN company_files USING (file_id)
    WHERE company IS NOT NULL AND n_total > 0 AND n_women <= n_total
    QUALIFY row_number() OVER (
        PARTITION BY company ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT ['1-9', '10-99', '100-999', '1000+'][least(length(n_total::VARCHAR), 4)] AS size_band,
       count(*) AS n_companies,
       100 * sum(n_women) / sum(n_total) AS pct_pooled,
       quantile_cont(pct_women, 0.25) AS pct_q1,
       quantile_cont(pct_women, 0.5) AS pct_median,
       quantile_cont(pct_women, 0.75) AS pct_q3
FROM newest
GROUP BY ALL
