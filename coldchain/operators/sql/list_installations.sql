-- The registry as stored.
SELECT * FROM installation_metadata
