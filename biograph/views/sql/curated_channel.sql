-- The curated evidence.
-- uses: channel_evidence
SELECT * EXCLUDE (feed) FROM channel_evidence WHERE feed = 'knowledge'
