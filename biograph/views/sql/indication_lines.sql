-- The lines that state an indication.
-- uses: well_formed_lines
SELECT file_name, line_no, f[1] AS target, f[2] AS attribute, f[3] AS value, f[4] AS label
FROM well_formed_lines
WHERE feed = 'ttd_disease' AND f[2] = 'INDICATI'
