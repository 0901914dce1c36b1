WITH latest AS (
    SELECT DISTINCT * FROM shelf_days QUALIFY sale_date = max(sale_date) OVER (PARTITION BY store_id)
), needs AS (
    SELECT store_id, sku, ceil((par::BIGINT - on_hand) / pack)::INT AS cases FROM latest WHERE pack > 0
)
SELECT store_id, sku, unnest(generate_series(1, cases))::INT AS case_no, cases, aisle
FROM needs LEFT JOIN products USING (sku)
