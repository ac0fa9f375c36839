-- Internal keys beside public ids.
-- uses: public_evidence
SELECT nid, gene_nid, disease_nid, gene_id, disease_id FROM public_evidence
