SELECT sku, list_sort(regexp_extract_all(tag_en, '\d+')) = list_sort(regexp_extract_all(spanish, '\d+')) AS numbers_kept,
       len(list_filter(string_split(coalesce(es_keywords, ''), '|'), lambda w: w <> '' AND contains(spanish, w))) > 0
           AS product_word,
       regexp_replace(lower(tag_en), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           <> regexp_replace(spanish, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS changed
FROM (SELECT *, lower(coalesce(tag_es, '')) AS spanish FROM products WHERE tag_en IS NOT NULL)
