-- The toxicogenomics lines with direct evidence.
-- uses: well_formed_lines
SELECT file_name, line_no,
    try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS gene_id,
    replace(f[4], ':', '_') AS disease_id, f[4] AS published_id, f[3] AS disease_name,
    f[5] AS evidence, f[9] AS pubmed_evidence
FROM well_formed_lines
WHERE feed = 'ctd' AND f[5] <> ''
