-- The text-mined evidence.
-- uses: channel_evidence
SELECT * EXCLUDE (feed) FROM channel_evidence WHERE feed = 'textmining'
