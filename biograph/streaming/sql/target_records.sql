-- One record per drug target.
-- uses: target_lines
SELECT target, min(value) FILTER (attribute = 'TARGNAME') AS gene_name, protein_list,
    count(*) FILTER (attribute = 'INDICATI') AS indications,
    count(*) FILTER (attribute = 'INDICATI' AND value = 'Approved') AS approved_indications
FROM (SELECT DISTINCT target, attribute, value, label FROM target_lines WHERE target IS NOT NULL)
LEFT JOIN (
    SELECT f[1] AS target, min(f[3]) AS protein_list
    FROM well_formed_lines
    WHERE feed = 'ttd_uniprot' AND f[2] = 'UNIPROID'
    GROUP BY ALL
) USING (target)
GROUP BY target, protein_list
HAVING bool_or(attribute = 'TARGETID')
