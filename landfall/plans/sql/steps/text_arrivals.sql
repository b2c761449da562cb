-- The arrivals with empty text as null.
SELECT row_id, nullif(COLUMNS(* EXCLUDE row_id), '') FROM arrivals
