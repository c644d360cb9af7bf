SELECT msg_partition, msg_offset, $flat_columns, ramo_mei, data_coleta FROM ($valid_transformed)
