WITH prompts AS (
    SELECT sku, 'short' AS template, concat('Tag line for ', name, ' (', brand, ', ', category, '): ', ingredients) AS body
    FROM products
    UNION ALL
    SELECT sku, 'verbose', concat('Write one friendly sentence for a shelf label, using only these facts. Name: ', name,
                                  '. Maker: ', brand, '. Section: ', category, '. Made from: ', ingredients, '.')
    FROM products
), budgets AS (
    SELECT template, count(*) AS prompts, sum(cost)::BIGINT AS tokens, max(cost)::BIGINT AS max_tokens,
           first(sku ORDER BY cost DESC, sku DESC) AS max_sku
    FROM (SELECT *, list_sum(list_transform(regexp_extract_all(body, '[A-Za-z]+|[^\s\pZ]'),
                                            lambda piece: (length(piece) + 3) // 4)) AS cost FROM prompts)
    GROUP BY template
)
SELECT *, 100 * (1 - tokens / (SELECT tokens FROM budgets WHERE template = 'verbose')) AS saving_pct FROM budgets
