-- A text copy changes only empty strings, which come back as null.
SELECT * REPLACE (
    nullif(source_name, '') AS source_name, nullif(association_type, '') AS association_type,
    nullif(pmid, '') AS pmid, nullif(sentence, '') AS sentence
)
FROM gene_disease_network
