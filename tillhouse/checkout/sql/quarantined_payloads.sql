SELECT DISTINCT event_id, store_id, payload
FROM lane_events
WHERE payload IS NULL OR NOT json_valid(payload)
   OR regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
