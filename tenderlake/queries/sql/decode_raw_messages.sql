SELECT msg_partition, msg_offset, $flat_columns FROM ($valid_messages)
