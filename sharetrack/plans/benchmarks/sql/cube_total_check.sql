WITH checks AS (
    SELECT response_id, 'sex' AS check_name, occupation_code, measure_code, quarter_code,
           age_code, '0' AS sex_code,
           max(cell_value) FILTER (cells.sex_code = '0') AS stated_total,
           max(cell_value) FILTER (cells.sex_code = '1')
               + max(cell_value) FILTER (cells.sex_code = '2') AS parts_total
    FROM flatten_labour_cubes cells
    GROUP BY response_id, occupation_code, measure_code, quarter_code, age_code
    UNION ALL
    SELECT response_id, 'age', occupation_code, measure_code, quarter_code, '999D', sex_code,
           max(cell_value) FILTER (age_code = '999D'),
           max(cell_value) FILTER (age_code = '0-39')
               + max(cell_value) FILTER (age_code = '40-54')
               + max(cell_value) FILTER (age_code = '55+')
    FROM flatten_labour_cubes
    GROUP BY response_id, occupation_code, measure_code, quarter_code, sex_code
)
SELECT * FROM checks WHERE abs(stated_total - parts_total) > 0.5
