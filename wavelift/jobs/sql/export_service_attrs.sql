SELECT row_number() OVER (ORDER BY service_instance_id, name, value) AS line_number, *
FROM $stage_service_attrs
