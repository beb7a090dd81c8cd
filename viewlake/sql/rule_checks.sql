-- App events with the alphabetical list of the quality rules that they fail.
SELECT *,
       list_filter([
           CASE WHEN (country IN ('IN', 'US', 'UK', 'DE', 'BR')) IS NOT TRUE THEN 'country_known' END,
           CASE WHEN (device_type_norm IN ('mobile', 'tv', 'web')) IS NOT TRUE THEN 'device_known' END,
           CASE WHEN (partition_key = user_id) IS NOT TRUE THEN 'key_matches' END,
           CASE WHEN time IS NULL THEN 'time_readable' END,
           CASE WHEN title_id IS NULL THEN 'title_present' END,
           CASE WHEN (event_type IN ('play', 'pause', 'seek', 'stop', 'search', 'complete')) IS NOT TRUE
                THEN 'type_known' END,
           CASE WHEN user_id IS NULL THEN 'user_present' END
       ], lambda name: name IS NOT NULL) AS failures
FROM app_rows
