-- The gene records with null for each dash.
SELECT gene_id, nullif(COLUMNS(* EXCLUDE (gene_id, modification_date)), '-'), modification_date
FROM gene_info
