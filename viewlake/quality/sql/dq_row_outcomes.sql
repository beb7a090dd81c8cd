SELECT event_id, coalesce(array_to_string(failures, ','), '') AS failed_rules,
       CASE WHEN len(failures) = 0 THEN 'Passed' ELSE 'Failed' END AS row_outcome
FROM rule_checks
