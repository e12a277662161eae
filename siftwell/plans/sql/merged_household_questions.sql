-- Household form variants merged: prefixes removed, the first definition of each name wins.
SELECT row_number() OVER (ORDER BY rk, row_no) AS ord, form, row_no, type, name, label_english, label_arabic, relevant
FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY rk, row_no) AS r FROM (
        SELECT CASE form WHEN 'hh_cholera' THEN 0 ELSE 1 END AS rk, form, row_no, type,
               regexp_replace(name, '^(Chol_HH_|Comm_HH_)', '') AS name, label_english, label_arabic,
               regexp_replace(relevant, 'Chol_HH_|Comm_HH_', '', 'g') AS relevant
        FROM form_questions WHERE form IN ('hh_cholera', 'hh_common')
    )
) WHERE r = 1
