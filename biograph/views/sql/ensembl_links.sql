-- The outside ids that are Ensembl ids.
-- uses: outside_ids
SELECT * FROM outside_ids WHERE outside_id ILIKE 'ensembl%'
