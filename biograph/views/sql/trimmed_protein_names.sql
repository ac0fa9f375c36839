-- Protein names trimmed at either end.
SELECT entry, regexp_replace(protein_names, '^[\t-\r\x{85}\p{Z}]+', '') AS left_trimmed,
    regexp_replace(protein_names, '[\t-\r\x{85}\p{Z}]+$', '') AS right_trimmed
FROM uniprot
