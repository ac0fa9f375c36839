-- The curated reports per month and source.
SELECT date_trunc('month', curated_at)::DATE AS month,
    coalesce(nullif(source_database, '-'), 'unknown') AS source, count(*) AS reports,
    count(*) FILTER (organism_a = 9606 AND organism_b = 9606) AS human_reports
FROM (SELECT DISTINCT * FROM biogrid WHERE curated_at IS NOT NULL)
GROUP BY ALL
