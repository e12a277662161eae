-- Non-null cells per column of the cholera household export, and whether the column is kept.
SELECT "column", n_values, n_values > 0 AS kept FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM hh_cholera) ON COLUMNS(*) INTO NAME "column" VALUE n_values
)
