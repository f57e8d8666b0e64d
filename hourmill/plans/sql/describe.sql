$field_statistics
