SELECT unnest(['archive', 'topic']) AS sink, inbox_id, source_id AS record_key, payload
FROM event_inbox
WHERE payload IS NOT NULL
