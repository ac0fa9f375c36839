-- The database edges.
-- uses: public_evidence
SELECT gene_id, nullif(disease_id, 'NA') AS disease_id, score, nullif(source_name, 'NA') AS source,
    nullif(association_type, 'NA') AS association_type, publication AS pubmed_evidence,
    nullif(sentence, 'NA') AS sentence_evidence
FROM public_evidence
