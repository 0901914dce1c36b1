WITH per_sku AS (
    SELECT sku, sum(qty) AS units, sum(qty::BIGINT * coalesce(unit_cents, 0)) AS cents
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND sku IS NOT NULL)
    GROUP BY sku
)
SELECT count(*) AS distinct_skus, coalesce(sum(units), 0)::BIGINT AS total_units,
       coalesce(sum(cents), 0)::BIGINT AS total_cents,
       printf('%016x', coalesce(bit_xor(('0x' || sha256(concat_ws(':', sku, units, cents))[:16])::UBIGINT), 0))
           AS fingerprint
FROM per_sku
