-- Household plan rows with '/' in variable names read as '.', flagged when the data has the variable.
WITH raw_headers AS (
    SELECT 'cholera' AS tool, column_name AS name FROM (DESCRIBE hh_cholera)
    UNION ALL
    SELECT 'common', column_name FROM (DESCRIBE hh_common)
),
headers AS (
    SELECT tool, CASE h
        WHEN 'row_index' THEN 'index'
        WHEN 'export_no' THEN 'number'
        WHEN 'adapt_lack.further' THEN 'adapt_lack.further_source'
        WHEN 'adapt_lack.dangerous' THEN 'adapt_lack.dangerous_source'
        WHEN 'adapt_lack.surface_water_other' THEN 'adapt_lack.less_preferred_drinking'
        WHEN 'adapt_lack.surface_water' THEN 'adapt_lack.surface_drinking'
        WHEN 'adapt_lack.untreated' THEN 'adapt_lack.less_preferred_other'
        WHEN 'adapt_lack.other_surface' THEN 'adapt_lack.surface_other'
        ELSE h END AS name
    FROM (SELECT tool, replace(regexp_replace(name, '^(Chol_HH_|Comm_HH_)', ''), '__', '.') AS h FROM raw_headers)
)
SELECT row_no, replace(dependent_variable, '/', '.') AS dependent_variable, dependent_variable_type,
       independent_variable, repeat_for_variable AS repeat_variable,
       replace(dependent_variable, '/', '.') IN (SELECT name FROM headers UNION ALL SELECT 'tool' UNION ALL SELECT 'tool_cholera') AS present
FROM analysis_plan WHERE plan = 'hh'
