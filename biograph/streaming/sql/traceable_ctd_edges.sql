-- The toxicogenomics edges with the place of their line.
-- uses: direct_evidence
SELECT file_name, line_no, gene_id, disease_id, evidence, pubmed_evidence FROM direct_evidence
