SELECT * FROM ($sightings) QUALIFY $is_last_record
