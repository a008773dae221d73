-- The distinct sends that keep every rule.
SELECT DISTINCT * FROM campaign_sends
WHERE customer_id IS NOT NULL AND channel = 'email' AND send_hour BETWEEN 0 AND 23 AND send_dow BETWEEN 0 AND 6
  AND 0 <= purchased AND purchased <= clicked AND clicked <= opened AND opened <= 1
