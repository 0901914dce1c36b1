SELECT count(*) AS raw_offers, count(DISTINCT slot) AS distinct_offers
FROM (SELECT unnest(slots) AS slot FROM flyers)
WHERE slot.sku IS NOT NULL AND slot.kind IS NOT NULL AND slot.amount IS NOT NULL AND slot.min_qty IS NOT NULL
