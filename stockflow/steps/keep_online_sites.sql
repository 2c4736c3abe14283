SELECT * FROM receipt_lines WHERE site IN (SELECT site FROM plant_master WHERE kind = 'sites')
