SELECT * FROM ($raw_topic) WHERE is_valid
