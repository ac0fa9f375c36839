-- The hypergeometric test of each disease and pathway, summed term by term.
-- uses: associations gene_protein_edges
WITH memberships AS (
    SELECT DISTINCT gene_id, disease_id, pathway
    FROM associations
    JOIN gene_protein_edges USING (gene_id)
    WHERE pathway IS NOT NULL
), counts AS (
    SELECT DISTINCT disease_id, pathway, count(*) OVER (PARTITION BY disease_id, pathway) AS k,
        count(DISTINCT gene_id) OVER (PARTITION BY disease_id) AS d,
        count(DISTINCT gene_id) OVER (PARTITION BY pathway) AS p,
        count(DISTINCT gene_id) OVER () AS n
    FROM memberships
)
SELECT disease_id, pathway, k AS shared_genes, d AS disease_genes, p AS pathway_genes,
    n AS universe_genes,
    greatest(1e-300, sum(exp(
        lgamma(p + 1) - lgamma(i + 1) - lgamma(p - i + 1)
        + lgamma(n - p + 1) - lgamma(d - i + 1) - lgamma(n - p - d + i + 1)
        - lgamma(n + 1) + lgamma(d + 1) + lgamma(n - d + 1)
    ))) AS p_value
FROM (SELECT *, unnest(generate_series(k, least(d, p))) AS i FROM counts)
GROUP BY disease_id, pathway, k, d, p, n
