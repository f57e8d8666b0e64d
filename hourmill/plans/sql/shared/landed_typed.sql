SELECT file_id, row_no, hour_key, $fields FROM ($landed_with_losses)
