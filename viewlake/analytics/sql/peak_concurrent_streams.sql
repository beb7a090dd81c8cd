-- A day's peak is first reached either when a span starts or at midnight.
WITH moments AS (
    SELECT starts_at AS moment FROM play_spans
    UNION
    SELECT CAST(floor(ends_at / 86400) AS BIGINT) * 86400 FROM play_spans
), loads AS (
    SELECT make_timestamp(moment * 1000000) AS peak_at, count(*) AS peak_streams
    FROM moments JOIN play_spans ON starts_at <= moment AND moment < ends_at
    GROUP BY moment
)
SELECT CAST(peak_at AS DATE) AS event_date, peak_streams, peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY CAST(peak_at AS DATE) ORDER BY peak_streams DESC, peak_at) = 1
