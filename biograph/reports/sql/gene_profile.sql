-- Each gene's partners, diseases, proteins and publications.
-- uses: gene_nodes gene_network gene_disease_edges gene_protein_edges publication_gene_edges
SELECT gene_id, gene_symbol, coalesce(partners, 0) AS partners,
    coalesce(confirmed, 0) AS confirmed_partners, coalesce(disease_edges, 0) AS disease_edges,
    coalesce(origins, 0) AS disease_origins, coalesce(proteins, 0) AS proteins,
    coalesce(publications, 0) AS publications
FROM gene_nodes
LEFT JOIN (
    SELECT gene_id, count(*) AS partners, count(*) FILTER (origin_count >= 2) AS confirmed
    FROM (SELECT unnest([gene_a, gene_b]) AS gene_id, origin_count FROM gene_network)
    GROUP BY ALL
) USING (gene_id)
LEFT JOIN (
    SELECT gene_id, count(*) AS disease_edges, count(DISTINCT origin) AS origins
    FROM gene_disease_edges
    GROUP BY ALL
) USING (gene_id)
LEFT JOIN (
    SELECT gene_id, count(*) AS proteins FROM gene_protein_edges GROUP BY ALL
) USING (gene_id)
LEFT JOIN (
    SELECT gene_id, count(*) AS publications FROM publication_gene_edges GROUP BY ALL
) USING (gene_id)
