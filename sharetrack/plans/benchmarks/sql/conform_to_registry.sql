WITH counts AS (
    SELECT admission_year, programme_id,
           if(isnan(offers_total), NULL, offers_total) AS total,
           if(isnan(offers_women), NULL, offers_women) AS women
    FROM study_admissions
)
SELECT admission_year::BIGINT AS admission_year, programme_id::VARCHAR AS programme_id,
       try_cast(total AS BIGINT) AS offers_total, try_cast(women AS BIGINT) AS offers_women
FROM counts
WHERE offers_total IS NOT DISTINCT FROM total AND offers_women IS NOT DISTINCT FROM women
