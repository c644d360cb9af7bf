CASE
    WHEN json_type(field_value) = 'VARCHAR' THEN 'string'
    WHEN json_type(field_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(json_type(field_value))
END
