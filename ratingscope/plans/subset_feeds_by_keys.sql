-- Business rows of the businesses whose records include state exactly 'NV', raw columns.
SELECT business_id, name, city, state, categories, stars FROM business
WHERE business_id IN (SELECT business_id FROM business WHERE state = 'NV' AND business_id IS NOT NULL)
