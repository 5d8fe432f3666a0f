SELECT * EXCLUDE (broker_ts, defect, body) FROM {parsed_messages} WHERE data_quality <> 'normal'
