SELECT ingest_date, rule_name, count(*) AS failures, count(*) FILTER (is_sole) AS sole_failures
FROM (SELECT ingest_date, unnest(failures) AS rule_name, len(failures) = 1 AS is_sole FROM rule_checks)
GROUP BY ingest_date, rule_name
