-- The distinct gene-disease pairs of the database.
-- uses: linked_evidence
SELECT DISTINCT gene_id, disease_id FROM linked_evidence
