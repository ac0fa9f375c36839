-- Each gene's ten most confident partners.
-- uses: scored_neighbours
SELECT gene AS gene_id,
    row_number() OVER (PARTITION BY gene ORDER BY best_score DESC, neighbour)::INTEGER AS position,
    neighbour AS partner_id, best_score
FROM scored_neighbours
QUALIFY position <= 10
