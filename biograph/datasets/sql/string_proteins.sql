-- The symbol and bare id of each protein of the scored network.
SELECT preferred_name AS gene_symbol, split_part(string_protein_id, '.', -1) AS string_id
FROM string_info
