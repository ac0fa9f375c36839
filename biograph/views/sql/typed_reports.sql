-- The numbers in each curated report.
SELECT interaction_id,
    try_cast(regexp_extract(entrez_gene_a, '^[+-]?[0-9]+$') AS BIGINT) AS gene_id_1,
    try_cast(regexp_extract(entrez_gene_b, '^[+-]?[0-9]+$') AS BIGINT) AS gene_id_2,
    try_cast(regexp_extract(score, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
        AS score
FROM biogrid
