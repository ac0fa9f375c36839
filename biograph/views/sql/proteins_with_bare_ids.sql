-- The network's proteins with their bare ids.
SELECT *, split_part(string_protein_id, '.', -1) AS string_id FROM string_info
