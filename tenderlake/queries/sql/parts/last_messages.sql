SELECT * FROM ($valid_messages) QUALIFY $is_last_message
