-- uses: lookup_properties
SELECT * FROM lookup_properties
LEFT JOIN (SELECT cost_class, rate FROM plant_master WHERE kind = 'rates') USING (cost_class)
