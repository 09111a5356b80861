WITH parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc, doc ->> '$.eventTime' AS time_text,
        doc ->> '$.eventType' AS event_type, doc ->> '$.run.runId' AS run_id,
        doc ->> '$.job.namespace' AS job_namespace, doc ->> '$.job.name' AS job_name,
        doc -> '$.inputs[*]' AS inputs, doc -> '$.outputs[*]' AS outputs,
        regexp_extract(time_text,
            '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
            ['local', 'sign', 'hours', 'minutes']) AS piece
    FROM event_inbox
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{1,14}') THEN epoch_ms(time_text::BIGINT)
            ELSE TRY_CAST(piece.local AS TIMESTAMP) - to_minutes(if(piece.sign = '-', -1, 1) * (
                60 * coalesce(TRY_CAST(piece.hours AS INT), 0)
                + coalesce(TRY_CAST(piece.minutes AS INT), 0)))
        END AS event_time
    FROM parsed
)
SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN ['malformed'] ELSE [v FOR v IN [
    CASE WHEN run_id IS NULL THEN 'missing_run_id' END,
    CASE WHEN NOT regexp_full_match(run_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        THEN 'bad_run_id' END,
    CASE WHEN job_namespace IS NULL OR job_name IS NULL THEN 'missing_job' END,
    CASE WHEN time_text IS NULL THEN 'missing_time' WHEN event_time IS NULL THEN 'bad_time' END,
    CASE WHEN event_type NOT IN ('START', 'COMPLETE', 'ABORT', 'FAIL', 'OTHER')
        THEN 'bad_event_type' END,
    CASE WHEN (doc ->> '$.producer') IS NULL THEN 'missing_producer' END,
    CASE WHEN (doc ->> '$.schemaURL') IS NULL THEN 'missing_schema_url' END,
    CASE WHEN list_bool_or([(d ->> '$.namespace') IS NULL OR (d ->> '$.name') IS NULL
        FOR d IN inputs || outputs]) THEN 'bad_dataset' END
] IF v IS NOT NULL] END AS violations
FROM timed
