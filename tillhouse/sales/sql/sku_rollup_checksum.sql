WITH per_sku AS (
    SELECT sku, sum(qty)::BIGINT AS units, sum(qty::BIGINT * coalesce(unit_cents, 0))::BIGINT AS revenue_cents
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND sku IS NOT NULL)
    GROUP BY sku
)
SELECT row_number() OVER (ORDER BY units DESC, sku)::INT AS "position", *, count(*) OVER () AS distinct_skus,
       sum(units) OVER ()::BIGINT AS total_units, sum(revenue_cents) OVER ()::BIGINT AS total_cents,
       (SELECT left(sha256(string_agg(concat_ws(':', sku, units, revenue_cents) || chr(10), '' ORDER BY sku)), 16)
        FROM per_sku) AS checksum
FROM per_sku
QUALIFY "position" <= 5
