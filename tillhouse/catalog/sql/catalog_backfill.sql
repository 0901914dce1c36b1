SELECT sku, name, ingredients, price_cents, len(string_split(ingredients, ','))::INT AS ingredient_count,
       regexp_matches(lower(ingredients), 'almond|cashew|hazelnut|peanut|pecan|walnut') AS nut_warning
FROM products
