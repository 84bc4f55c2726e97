-- The date texts of both sheets that can be read, with their dates.
SELECT date_text, try_strptime(date_text, '%d.%m.%Y')::DATE AS day
FROM (
    SELECT deadline_text AS date_text FROM vacancy_applicants
    UNION
    SELECT published_until_text FROM vacancy_hires
)
WHERE regexp_full_match(date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND year(day) > 0
