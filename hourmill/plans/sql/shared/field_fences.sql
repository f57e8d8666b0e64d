SELECT *, p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high FROM ($field_statistics)
