-- The untrimmed pieces of each target's protein lists.
-- uses: well_formed_lines
SELECT f[1] AS target, unnest(string_split(f[3], ';')) AS protein_id
FROM well_formed_lines
WHERE feed = 'ttd_uniprot' AND f[2] = 'UNIPROID'
