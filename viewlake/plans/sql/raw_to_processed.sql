SELECT * EXCLUDE (time, ingest_date, kind, payload) FROM player_rows
