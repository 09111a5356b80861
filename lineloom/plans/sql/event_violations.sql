SELECT inbox_id, unnest(violations) AS violation FROM {{checked_payloads}}
