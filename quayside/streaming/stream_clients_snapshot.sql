SELECT row_id, clinic_id, exported_at, client_code, client_name, pet_code, species FROM current_clients
