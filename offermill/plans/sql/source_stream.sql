SELECT * EXCLUDE (body) FROM {parsed_messages}
