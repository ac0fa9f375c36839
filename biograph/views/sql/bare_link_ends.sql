-- The ends of each link with and without their prefix.
SELECT protein1, protein2, split_part(protein1, '.', -1) AS bare_protein1,
    split_part(protein2, '.', -1) AS bare_protein2
FROM string_links
