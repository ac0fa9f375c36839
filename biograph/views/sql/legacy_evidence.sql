-- The evidence with null for any text that contains NA.
SELECT * REPLACE (
    CASE WHEN source_name NOT LIKE '%NA%' THEN source_name END AS source_name,
    CASE WHEN association_type NOT LIKE '%NA%' THEN association_type END AS association_type,
    CASE WHEN pmid NOT LIKE '%NA%' THEN pmid END AS pmid,
    CASE WHEN sentence NOT LIKE '%NA%' THEN sentence END AS sentence
)
FROM gene_disease_network
