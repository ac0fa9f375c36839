-- The curated reports on two identified human genes.
SELECT *
FROM (
    SELECT try_cast(regexp_extract(entrez_gene_a, '^[+-]?[0-9]+$') AS BIGINT) AS gene_id_1,
        try_cast(regexp_extract(entrez_gene_b, '^[+-]?[0-9]+$') AS BIGINT) AS gene_id_2,
        nullif(qualifications, '-') AS phenotypes,
        nullif(pubmed_id, '-') AS pubmed_evidence,
        try_cast(
            regexp_extract(score, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE
        ) AS score,
        nullif(source_database, '-') AS source,
        nullif(biogrid.score, '-') AS score_text,
        curated_at
    FROM biogrid
    WHERE organism_a = 9606 AND organism_b = 9606
)
WHERE gene_id_1 IS NOT NULL AND gene_id_2 IS NOT NULL
