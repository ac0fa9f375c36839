-- The lines of the psychiatric feed.
-- uses: well_formed_lines
SELECT try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS gene_id,
    f[5] AS psychiatric_disorder,
    try_cast(regexp_extract(f[7], '^[+-]?[0-9]+$') AS BIGINT) AS evidence,
    try_cast(regexp_extract(f[8], '^[+-]?[0-9]+$') AS BIGINT) AS validated_evidence,
    try_cast(
        regexp_extract(f[6], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE
    ) AS score,
    replace(f[3], 'umls:', 'UMLS_') AS disease_id,
    f[4] AS disease_name
FROM well_formed_lines
WHERE feed = 'psygenet'
