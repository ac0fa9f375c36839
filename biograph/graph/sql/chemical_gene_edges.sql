-- The chemicals through which diseases are inferred for each gene.
-- uses: well_formed_lines
SELECT f[6] AS chemical, try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS gene_id,
    count(DISTINCT nullif(f[4], '')) AS diseases,
    max(try_cast(
        regexp_extract(f[7], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE
    )) AS best_score
FROM well_formed_lines
WHERE feed = 'ctd' AND f[5] = '' AND chemical <> '' AND gene_id IS NOT NULL
GROUP BY ALL
