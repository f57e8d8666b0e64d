WITH learned_from AS ($typed_lines)
SELECT hour_key, $filled_fields FROM learned_from, ($fill_values)
