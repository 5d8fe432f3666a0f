WITH entries AS (
    SELECT DISTINCT counter, fault_type, record_id,
           (record_id NOT IN ('non_dict', 'unknown')) IS TRUE AS has_id
    FROM fault_log
), arrivals AS (
    SELECT data_quality AS fault_type, record_id FROM {parsed_messages}
    WHERE data_quality <> 'normal'
), log_side AS (
    SELECT fault_type, count(*) AS logged, count(*) FILTER (has_id) AS traceable,
           count(*) FILTER (has_id AND EXISTS (
               SELECT 1 FROM arrivals a
               WHERE a.fault_type = e.fault_type AND a.record_id = e.record_id
           )) AS found,
           traceable - found AS lost
    FROM entries e GROUP BY fault_type
), topic_side AS (
    SELECT fault_type, count(*) AS anomalies,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM entries e
               WHERE has_id AND a.fault_type = e.fault_type AND a.record_id = e.record_id
           )) AS unlogged
    FROM arrivals a GROUP BY fault_type
)
SELECT fault_type, coalesce(COLUMNS(* EXCLUDE (fault_type)), 0)
FROM log_side FULL JOIN topic_side USING (fault_type)
