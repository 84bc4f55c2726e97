SELECT raw.team, latest.label, raw.role_list
FROM member_snapshots raw
LEFT JOIN (SELECT * FROM people QUALIFY snapshot_month = max(snapshot_month) OVER ()) latest
    USING (ident)
WHERE raw.loaded_month = (SELECT max(loaded_month) FROM member_snapshots) AND raw.end_text IS NULL
