SELECT * FROM ($transformed_topic) WHERE is_valid
