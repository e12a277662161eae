-- Which household export carries each harmonised column, and how many values it holds there.
WITH counts AS (
    SELECT 'cholera' AS tool, name, n FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM hh_cholera) ON COLUMNS(*) INTO NAME name VALUE n
    )
    UNION ALL
    SELECT 'common', name, n FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM hh_common) ON COLUMNS(*) INTO NAME name VALUE n
    )
),
harmonised AS (
    SELECT tool, n, CASE h
        WHEN 'row_index' THEN 'index'
        WHEN 'export_no' THEN 'number'
        WHEN 'adapt_lack.further' THEN 'adapt_lack.further_source'
        WHEN 'adapt_lack.dangerous' THEN 'adapt_lack.dangerous_source'
        WHEN 'adapt_lack.surface_water_other' THEN 'adapt_lack.less_preferred_drinking'
        WHEN 'adapt_lack.surface_water' THEN 'adapt_lack.surface_drinking'
        WHEN 'adapt_lack.untreated' THEN 'adapt_lack.less_preferred_other'
        WHEN 'adapt_lack.other_surface' THEN 'adapt_lack.surface_other'
        ELSE h END AS h
    FROM (SELECT tool, n, replace(regexp_replace(name, '^(Chol_HH_|Comm_HH_)', ''), '__', '.') AS h FROM counts)
)
SELECT coalesce(c.h, k.h) AS "column", c.h IS NOT NULL AS in_common, k.h IS NOT NULL AS in_cholera,
       c.n AS n_common, k.n AS n_cholera
FROM (SELECT * FROM harmonised WHERE tool = 'common') c
FULL JOIN (SELECT * FROM harmonised WHERE tool = 'cholera') k ON c.h = k.h
