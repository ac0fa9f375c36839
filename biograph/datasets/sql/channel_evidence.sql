-- The lines of the three evidence channels in one shape.
-- uses: well_formed_lines
SELECT feed, f[2] AS gene_symbol, f[3] AS disease_id, f[4] AS disease_name,
    CASE feed WHEN 'textmining' THEN f[7] ELSE f[5] END AS source,
    try_cast(round_even(try_cast(regexp_extract(
        CASE feed WHEN 'textmining' THEN f[6] ELSE f[7] END,
        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
    ) AS DOUBLE), 0) AS BIGINT) AS confidence,
    CASE feed WHEN 'knowledge' THEN f[6] ELSE feed END AS type
FROM well_formed_lines
WHERE feed IN ('knowledge', 'textmining', 'experiment')
