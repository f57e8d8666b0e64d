SELECT * FROM ($landed_text) WHERE hour_key = '2023010109'
