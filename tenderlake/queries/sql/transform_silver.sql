SELECT $flat_columns, ramo_mei FROM ($last_messages)
