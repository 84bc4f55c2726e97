-- The kept rows with their labels, still with email.
SELECT kept_rows.*, name_label, label_source, label
FROM kept_rows
JOIN labelled_names ON kept_rows.first_name IS NOT DISTINCT FROM labelled_names.first_name
