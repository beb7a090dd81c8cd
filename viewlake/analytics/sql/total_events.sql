SELECT count(*) AS total_events FROM playback_events
