-- App events with their UTC time, dates and tidied labels.
SELECT * EXCLUDE (iso), CAST(time AS DATE) AS event_date
FROM (
    SELECT *,
           try_cast(iso.day || ' ' || iso.clock || substr('00:00:00', length(iso.clock) + 1) AS TIMESTAMP)
               - to_hours(coalesce(try_cast(iso.sign || iso.hours AS INTEGER), 0))
               - to_minutes(coalesce(try_cast(iso.sign || iso.minutes AS INTEGER), 0)) AS time,
           make_date(ingest_year, ingest_month, ingest_day) AS ingest_date,
           trim(lower(event_type), ' ') AS kind,
           trim(lower(device_type), ' ') AS device_type_norm
    FROM (
        SELECT *,
               regexp_extract(
                   trim(event_timestamp, ' '),
                   '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?)?$',
                   ['day', 'clock', 'sign', 'hours', 'minutes']
               ) AS iso
        FROM raw_events
    )
)
