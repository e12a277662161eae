-- The cholera key informant export with system columns and shifted questions renamed at once.
SELECT * RENAME (
    row_index AS "index",
    export_no AS number,
    w_watersmell AS w_waterneeds,
    w_waterquality_what AS w_watersmell,
    w_waterquality_what_list AS w_waterquality_what,
    w_waterquality_what_list__smell AS w_waterquality_what__smell,
    w_waterquality_what_list__colour AS w_waterquality_what__colour,
    w_waterquality_what_list__taste AS w_waterquality_what__taste,
    w_waterquality_what_list__none AS w_waterquality_what__none
)
FROM ki_cholera
