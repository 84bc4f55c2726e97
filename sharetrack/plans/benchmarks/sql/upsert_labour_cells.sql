SELECT occupation_code, measure_code, quarter_code, age_code, sex_code,
       cell_value, response_id, fetched_at
FROM flatten_labour_cubes JOIN labour_cubes USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY occupation_code, measure_code, quarter_code, age_code, sex_code
    ORDER BY fetched_at DESC, response_id DESC) = 1
