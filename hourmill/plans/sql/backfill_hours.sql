SELECT hour_key, $fields FROM ($typed_lines) WHERE hour_key BETWEEN '2022123118' AND '2023010111'
