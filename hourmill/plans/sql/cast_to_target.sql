SELECT file_id, row_no, hour_key, $fields, n_uncastable::INTEGER AS n_uncastable
FROM ($landed_with_losses)
