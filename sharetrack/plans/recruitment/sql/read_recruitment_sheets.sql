WITH split AS (
    SELECT sheet_id, sheet_kind, regexp_split_to_array(body, '\r?\n') AS lines,
           string_split(lines[8], ';') AS header,
           CASE sheet_kind
                WHEN 'applicants'
                THEN ['deadline_text', 'vacancy_id', 'n_total', 'n_women', 'job_title']
                WHEN 'hires' THEN ['published_until_text', 'vacancy_id', 'n_total', 'n_women']
           END AS wanted
    FROM recruitment_sheets
),
numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INTEGER AS line_no,
           string_split(unnest(lines), ';') AS fields
    FROM split
    WHERE list_bool_and([len(list_filter(header, lambda h: h = name)) = 1 FOR name IN wanted])
),
picked AS (
    SELECT *, [nullif(fields[list_position(header, name)], '') FOR name IN wanted] AS v
    FROM numbered
    WHERE line_no > 8 AND len(fields) = len(header)
)
SELECT sheet_id, line_no, sheet_kind, try_cast(v[2] AS BIGINT) AS vacancy_id, v[5] AS job_title,
       v[1] AS date_text, try_cast(v[3] AS BIGINT) AS n_total, try_cast(v[4] AS BIGINT) AS n_women
FROM picked
WHERE list_bool_and([n IS NULL OR regexp_full_match(n, '[0-9]{1,18}') FOR n IN v[2:4]])
