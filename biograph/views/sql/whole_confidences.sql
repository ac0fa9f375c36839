-- Text-mined confidences as published and as whole numbers.
-- uses: well_formed_lines
SELECT file_name, line_no, f[6] AS confidence,
    try_cast(round_even(try_cast(
        regexp_extract(f[6], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE
    ), 0) AS BIGINT) AS whole_confidence
FROM well_formed_lines
WHERE feed = 'textmining'
