-- The format of each feed that arrives as lines.
SELECT *
FROM (VALUES
    ('ctd', 30, 9, false),
    ('knowledge', 1, 7, false),
    ('textmining', 1, 7, false),
    ('experiment', 1, 7, false),
    ('psygenet', 2, 8, true),
    ('ttd_disease', 23, 4, true),
    ('ttd_uniprot', 23, 3, true),
    ('interactome', 1, 2, false),
    ('pathwaycommons', 2, 6, true)
) AS layouts(feed, first_data_line, width, lenient)
