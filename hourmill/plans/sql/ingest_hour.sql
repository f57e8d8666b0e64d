SELECT $fields FROM ($typed_lines) WHERE hour_key = '2023010109'
