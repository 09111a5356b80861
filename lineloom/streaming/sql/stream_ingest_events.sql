SELECT received_at::DATE AS received_date, coalesce(event_type, 'rejected') AS outcome,
    count(*) AS events, count(DISTINCT run_id) AS runs, min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM event_inbox JOIN {{ingest_event_log}} USING (inbox_id)
GROUP BY ALL
