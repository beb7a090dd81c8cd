SELECT country, count(*) AS events FROM playback_events GROUP BY country ORDER BY events DESC, country NULLS LAST
