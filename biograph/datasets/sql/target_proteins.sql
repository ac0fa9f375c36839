-- The proteins of each target.
-- uses: listed_proteins
SELECT target,
    regexp_replace(protein_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS protein_id
FROM listed_proteins
