SELECT * FROM playback_events
