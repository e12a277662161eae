-- Reviewed log rows in replay order: external logs first, internal last.
SELECT uuid, agency, enum_firstname, enum_lastname, area, variable, issue, old_value, new_value, check_id, fix,
       checked_by, priority, row_number() OVER (ORDER BY priority, log_file, log_row) AS seq
FROM (SELECT *, CAST(CASE WHEN log_kind = 'external' THEN 1 ELSE 2 END AS INTEGER) AS priority FROM cleaning_feedback)
