-- The legacy database edges.
-- uses: public_evidence
SELECT gene_id,
    CASE WHEN disease_id NOT LIKE '%NA%' THEN disease_id END AS disease_id,
    score,
    CASE WHEN source_name NOT LIKE '%NA%' THEN source_name END AS source,
    CASE WHEN association_type NOT LIKE '%NA%' THEN association_type END AS association_type,
    publication AS pubmed_evidence,
    CASE WHEN sentence NOT LIKE '%NA%' THEN sentence END AS sentence_evidence
FROM public_evidence
