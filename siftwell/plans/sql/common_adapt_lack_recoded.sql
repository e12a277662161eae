-- The common household export with adapt_lack choice codes recoded in answers and indicator headers.
SELECT * REPLACE (
    array_to_string(list_transform(
        list_filter(regexp_split_to_array(Comm_HH_adapt_lack, '\s+'), lambda t: t <> ''),
        lambda t: CASE t
            WHEN 'surface_water_other' THEN 'less_preferred_drinking'
            WHEN 'surface_water' THEN 'surface_drinking'
            WHEN 'untreated' THEN 'less_preferred_other'
            WHEN 'other_surface' THEN 'surface_other'
            ELSE t END
    ), ' ') AS Comm_HH_adapt_lack
) RENAME (
    Comm_HH_adapt_lack__surface_water_other AS Comm_HH_adapt_lack__less_preferred_drinking,
    Comm_HH_adapt_lack__surface_water AS Comm_HH_adapt_lack__surface_drinking,
    Comm_HH_adapt_lack__untreated AS Comm_HH_adapt_lack__less_preferred_other,
    Comm_HH_adapt_lack__other_surface AS Comm_HH_adapt_lack__surface_other
)
FROM hh_common
