SELECT $flat_columns, ramo_mei FROM ($notices)
