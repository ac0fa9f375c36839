-- A Parquet copy changes nothing.
SELECT * FROM string_links
