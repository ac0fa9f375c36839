-- The evidence that has both a gene and a disease.
-- uses: public_evidence
SELECT * FROM public_evidence WHERE gene_id IS NOT NULL AND disease_id <> 'NA'
