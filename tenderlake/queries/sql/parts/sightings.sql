SELECT * FROM ($flat_records) WHERE numero_controle <> ''
