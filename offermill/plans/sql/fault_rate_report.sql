WITH faults AS (
    SELECT fault_name, weight,
           fault_name IN ('malformed_json', 'binary_garbage', 'empty_record') AS unlabelled
    FROM fault_profiles WHERE profile_name = 'default' AND fault_name <> 'normal'
), expected AS (
    SELECT fault_name AS label, weight FROM faults WHERE NOT unlabelled
    UNION ALL SELECT NULL, sum(weight) FROM faults WHERE unlabelled
    UNION ALL SELECT 'normal', 1 - sum(weight) FROM faults
), seen AS (
    SELECT data_quality AS label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
    FROM {parsed_messages} GROUP BY data_quality
)
SELECT coalesce(seen.label, expected.label) AS data_quality, coalesce(n, 0) AS messages,
       coalesce(share, 0) AS observed_share,
       coalesce(weight, 0) AS expected_share,
       observed_share / nullif(expected_share, 0) AS ratio
FROM seen FULL JOIN expected ON seen.label IS NOT DISTINCT FROM expected.label
