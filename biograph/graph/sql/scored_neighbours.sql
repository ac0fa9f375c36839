-- The best score of each pair of different genes, from both of its ends.
-- uses: string_target_target
SELECT gene, neighbour, max(combined_score) AS best_score
FROM (
    SELECT unnest([gene_id_1, gene_id_2]) AS gene, unnest([gene_id_2, gene_id_1]) AS neighbour,
        combined_score
    FROM string_target_target
)
WHERE gene <> neighbour AND combined_score IS NOT NULL
GROUP BY ALL
