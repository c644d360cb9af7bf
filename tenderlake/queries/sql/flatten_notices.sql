SELECT record_id, $flat_columns FROM ($flat_records)
