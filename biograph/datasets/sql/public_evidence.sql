-- The database's evidence with public ids, NA markers still in place.
SELECT gene_disease_network.*, gene_id, disease_id,
    try_cast(regexp_extract(pmid, '^[+-]?[0-9]+$') AS BIGINT) AS publication
FROM gene_disease_network
LEFT JOIN gene_attributes USING (gene_nid)
LEFT JOIN disease_attributes USING (disease_nid)
