-- What a bulk export holds and leaves out, per label.
-- uses: gene_nodes disease_nodes gene_network gene_disease_edges gene_protein_edges
WITH genes AS (SELECT gene_id FROM gene_nodes)
SELECT 'Gene' AS label, 'node' AS element, count(*) AS exported, 0::BIGINT AS left_out FROM genes
UNION ALL
SELECT 'Protein', 'node', count(DISTINCT entry), 0 FROM uniprot
UNION ALL
SELECT 'Disease', 'node', count(*), 0 FROM disease_nodes
UNION ALL
SELECT 'INTERACTS_WITH', 'relationship', count(*) FILTER (whole), count(*) FILTER (NOT whole)
FROM (SELECT gene_a IN (FROM genes) AND gene_b IN (FROM genes) AS whole FROM gene_network)
UNION ALL
SELECT 'ASSOCIATED_WITH', 'relationship', count(*) FILTER (whole), count(*) FILTER (NOT whole)
FROM (
    SELECT gene_id IN (FROM genes) AND edge_rows IS NOT NULL AS whole
    FROM gene_disease_edges
    LEFT JOIN disease_nodes USING (origin, disease_id)
)
UNION ALL
SELECT 'ENCODES', 'relationship', count(*) FILTER (whole), count(*) FILTER (NOT whole)
FROM (
    SELECT gene_id IN (FROM genes) AND uniprot_id IN (SELECT entry FROM uniprot) AS whole
    FROM gene_protein_edges
)
