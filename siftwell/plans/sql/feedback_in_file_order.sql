-- Reviewed log rows numbered by (log_file, log_row).
SELECT uuid, agency, enum_firstname, enum_lastname, area, variable, issue, old_value, new_value, check_id, fix,
       checked_by, label_english, label_arabic, comment, log_kind, log_file, log_row,
       row_number() OVER (ORDER BY log_file, log_row) AS seq
FROM cleaning_feedback
