-- The undirected network of curated reports, each edge from both of its ends.
-- uses: human_reports
SELECT gene_id_1 AS gene, gene_id_2 AS neighbour FROM human_reports WHERE gene_id_1 <> gene_id_2
UNION
SELECT gene_id_2, gene_id_1 FROM human_reports WHERE gene_id_1 <> gene_id_2
