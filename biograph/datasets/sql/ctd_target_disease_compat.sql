-- The legacy toxicogenomics edges.
-- uses: direct_evidence
SELECT gene_id, published_id AS disease_id, evidence, pubmed_evidence FROM direct_evidence
