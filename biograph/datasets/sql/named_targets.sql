-- One row per id line and name line of a target.
-- uses: target_lines
SELECT ids.target, ids.value AS target_id, names.value AS gene_name
FROM target_lines AS ids
LEFT JOIN target_lines AS names ON names.target = ids.target AND names.attribute = 'TARGNAME'
WHERE ids.attribute = 'TARGETID' AND ids.target IS NOT NULL
