SELECT * EXCLUDE (duration_seconds) FROM {{run_state}}
