-- The newest value of every property.
SELECT item_id, property_name,
       first(property_value ORDER BY recorded_ms DESC, property_value DESC NULLS LAST) AS property_value,
       max(recorded_ms) AS recorded_ms, count(DISTINCT recorded_ms) AS versions
FROM item_properties GROUP BY item_id, property_name
