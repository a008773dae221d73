-- Every item's present category, availability and price.
SELECT item_id,
       max(try_cast(property_value AS BIGINT))
           FILTER (property_name = 'categoryid' AND regexp_full_match(property_value, '[0-9]{1,18}')) AS category_id,
       bool_or(property_name = 'available' AND property_value = '1') AS is_available,
       max(try_cast(property_value[2:] AS DOUBLE))
           FILTER (property_name = '790' AND regexp_full_match(property_value, 'n[0-9]+\.[0-9]+')) AS price
FROM ${item_latest_properties} GROUP BY item_id
