WITH counted AS (
    SELECT rule_name,
           (SELECT count(*) FROM rule_checks WHERE NOT list_contains(failures, rule_name)) AS passed,
           (SELECT count(*) FROM rule_checks WHERE list_contains(failures, rule_name)) AS failed
    FROM unnest([
        'user_present', 'title_present', 'time_readable', 'type_known', 'device_known', 'country_known', 'key_matches'
    ]) AS rules(rule_name)
)
SELECT *, CASE WHEN failed * 100 <= passed + failed THEN 'Passed' ELSE 'Failed' END AS outcome FROM counted
