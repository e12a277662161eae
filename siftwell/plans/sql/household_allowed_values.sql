-- Valid answers of every household select question, one row per (question, position).
WITH questions AS (
    SELECT name, split_part(type, ' ', 1) AS kind,
           CASE WHEN strpos(type, ' ') > 0 THEN trim(substr(type, strpos(type, ' ') + 1)) END AS list_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY rk, row_no) AS r FROM (
            SELECT CASE form WHEN 'hh_cholera' THEN 0 ELSE 1 END AS rk, row_no, type,
                   regexp_replace(name, '^(Chol_HH_|Comm_HH_)', '') AS name
            FROM form_questions WHERE form IN ('hh_cholera', 'hh_common')
        )
    ) WHERE r = 1
),
recoded AS (
    SELECT CASE form WHEN 'hh_cholera' THEN 0 ELSE 1 END AS rk, row_no, list_name,
           CASE
               WHEN form = 'hh_cholera' AND list_name IN (
                   SELECT trim(substr(type, strpos(type, ' ') + 1)) FROM form_questions
                   WHERE form = 'hh_cholera' AND name = 'Chol_HH_adapt_lack')
               THEN CASE name WHEN 'further' THEN 'further_source' WHEN 'dangerous' THEN 'dangerous_source' ELSE name END
               WHEN form = 'hh_common' AND list_name IN (
                   SELECT trim(substr(type, strpos(type, ' ') + 1)) FROM form_questions
                   WHERE form = 'hh_common' AND name = 'Comm_HH_adapt_lack')
               THEN CASE name WHEN 'surface_water_other' THEN 'less_preferred_drinking'
                              WHEN 'surface_water' THEN 'surface_drinking'
                              WHEN 'untreated' THEN 'less_preferred_other'
                              WHEN 'other_surface' THEN 'surface_other' ELSE name END
               ELSE name
           END AS name,
           label_english, label_arabic
    FROM form_choices WHERE form IN ('hh_cholera', 'hh_common')
),
choices AS (
    SELECT row_number() OVER (ORDER BY rk, row_no) AS ord, list_name, name, label_english, label_arabic FROM (
        SELECT *, row_number() OVER (PARTITION BY list_name, name ORDER BY rk, row_no) AS r FROM recoded
    ) WHERE r = 1
),
catalog AS (
    SELECT q.name, q.kind, q.list_name,
           list(c.name ORDER BY c.ord) AS codes,
           list(c.label_english ORDER BY c.ord) AS labels_english,
           list(c.label_arabic ORDER BY c.ord) AS labels_arabic
    FROM questions q JOIN choices c ON q.list_name = c.list_name
    WHERE starts_with(q.kind, 'select_one') OR starts_with(q.kind, 'select_multiple')
    GROUP BY q.name, q.kind, q.list_name
)
SELECT name AS question, CAST(p AS INTEGER) AS position, codes[p] AS value
FROM catalog, range(1, len(codes) + 1) AS t(p)
