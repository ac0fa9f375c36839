-- The toxicogenomics edges.
-- uses: direct_evidence
SELECT gene_id, disease_id, evidence, pubmed_evidence FROM direct_evidence
