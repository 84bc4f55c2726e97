-- Every raw row with its two dates; an unreadable date or a missing start is null.
SELECT *,
       CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND start_text NOT LIKE '0000%'
            THEN try_cast(start_text AS DATE) END AS start_date,
       CASE WHEN coalesce(end_text, '') = '' THEN DATE '2099-01-01'
            WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND end_text NOT LIKE '0000%'
            THEN try_cast(end_text AS DATE) END AS end_date
FROM member_snapshots
