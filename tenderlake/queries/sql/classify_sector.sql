SELECT DISTINCT record_id, numero_controle, ramo_mei FROM ($flat_records)
