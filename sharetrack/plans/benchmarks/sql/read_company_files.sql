WITH split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM company_files
),
numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) || ';' AS line
    FROM split
    WHERE lines[1] = 'company;n_total;n_women'
),
unquoted AS (
    SELECT file_id, line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^";]*);', 1)] AS v
    FROM numbered
    WHERE line_no > 1 AND regexp_full_match(line, '(("([^"]|"")*"|[^";]*);){3}')
)
SELECT file_id, line_no, v[1] AS company,
       try_cast(v[2] AS BIGINT) AS n_total, try_cast(v[3] AS BIGINT) AS n_women
FROM unquoted
WHERE list_bool_and([n IS NULL OR regexp_full_match(n, '[0-9]{1,18}') FOR n IN v[2:3]])
