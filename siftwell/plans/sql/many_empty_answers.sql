-- Interviews with many more empty cells than others of their tool (above q3 + 2.5 IQR).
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
),
widths AS (
    SELECT count(DISTINCT name) + 3 AS total,
           count(DISTINCT name) FILTER (WHERE tool = 'cholera') AS cholera,
           count(DISTINCT name) FILTER (WHERE tool = 'common') AS common
    FROM headers
),
counted AS (
    SELECT 'cholera' AS tool, uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district,
           len(l) - list_count(l) + (SELECT total - cholera - 3 FROM widths) AS c
    FROM (SELECT *, list_value(*COLUMNS(*)) AS l FROM hh_cholera)
    UNION ALL
    SELECT 'common', uuid, g_enum_agency, g_enum_name, g_enum_last_name, g_sub_district,
           len(l) - list_count(l) + (SELECT total - common - 3 FROM widths)
    FROM (SELECT *, list_value(*COLUMNS(*)) AS l FROM hh_common)
),
limits AS (
    SELECT tool, q[2] + 2.5 * (q[2] - q[1]) AS threshold
    FROM (SELECT tool, quantile_cont(c, [0.25, 0.75]) AS q FROM counted GROUP BY tool)
)
SELECT uuid, g_enum_agency AS agency, g_enum_name AS enum_firstname, g_enum_last_name AS enum_lastname,
       g_sub_district AS area, 'Number of NA entries' AS variable, 'The majority of entries are NAs' AS issue,
       CAST(c AS VARCHAR) AS old_value, '' AS new_value, '2' AS check_id, 'Checked with partner' AS fix,
       'ON' AS checked_by
FROM counted JOIN limits USING (tool)
WHERE c > threshold
