SELECT nullif(COLUMNS(* EXCLUDE (loaded_month)), ''), loaded_month
FROM member_snapshots
