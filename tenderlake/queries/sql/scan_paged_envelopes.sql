SELECT fetch_id, run_id, pagina, item_position, $flat_columns FROM ($page_records)
