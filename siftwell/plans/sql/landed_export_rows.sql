-- Every row of the four exports with its source, row number and count of answered cells.
SELECT 'hh_common' AS source, CAST(row_index AS BIGINT) AS row_number, uuid,
       CAST(len(list_filter(l, lambda x: x IS NOT NULL AND regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) AS INTEGER) AS n_answered
FROM (SELECT uuid, row_index, list_value(*COLUMNS(*)) AS l FROM hh_common)
UNION ALL
SELECT 'hh_cholera' AS source, CAST(row_index AS BIGINT) AS row_number, uuid,
       CAST(len(list_filter(l, lambda x: x IS NOT NULL AND regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) AS INTEGER) AS n_answered
FROM (SELECT uuid, row_index, list_value(*COLUMNS(*)) AS l FROM hh_cholera)
UNION ALL
SELECT 'ki_common' AS source, CAST(row_index AS BIGINT) AS row_number, uuid,
       CAST(len(list_filter(l, lambda x: x IS NOT NULL AND regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) AS INTEGER) AS n_answered
FROM (SELECT uuid, row_index, list_value(*COLUMNS(*)) AS l FROM ki_common)
UNION ALL
SELECT 'ki_cholera' AS source, CAST(row_index AS BIGINT) AS row_number, uuid,
       CAST(len(list_filter(l, lambda x: x IS NOT NULL AND regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) AS INTEGER) AS n_answered
FROM (SELECT uuid, row_index, list_value(*COLUMNS(*)) AS l FROM ki_cholera)
