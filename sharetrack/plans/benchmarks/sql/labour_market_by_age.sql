WITH counted AS (
    SELECT quarter_code, age_code,
           list_position(['0-39', '40-54', '55+', '999D'], age_code) AS age_order,
           coalesce(max(cell_value) FILTER (sex_code = '0'), 0) AS n_both,
           coalesce(max(cell_value) FILTER (sex_code = '1'), 0) AS n_men,
           coalesce(max(cell_value) FILTER (sex_code = '2'), 0) AS n_women
    FROM upsert_labour_cells
    WHERE occupation_code = '251' AND measure_code = 'Lonsstakere' AND sex_code IN ('0', '1', '2')
      AND quarter_code LIKE '%K1' AND age_code IN ('0-39', '40-54', '55+', '999D')
    GROUP BY quarter_code, age_code
)
SELECT *, round_even(n_women / nullif(n_both, 0) * 100 * 100, 0) / 100 AS pct_women
FROM counted
