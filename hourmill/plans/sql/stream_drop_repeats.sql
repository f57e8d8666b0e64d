SELECT DISTINCT * FROM ($landed_text)
