-- The change feed without replays and without updates that arrived over 72 hours late.
SELECT DISTINCT * FROM incident_updates WHERE received_at <= changed_at + INTERVAL 72 HOUR
