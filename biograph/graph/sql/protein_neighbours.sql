-- The undirected protein network, each edge from both of its ends.
-- uses: protein_links
SELECT protein1 AS protein, protein2 AS neighbour FROM protein_links WHERE protein1 <> protein2
UNION
SELECT protein2, protein1 FROM protein_links WHERE protein1 <> protein2
