"""Product search for shopper queries: fuzzy, keyword and semantic matching."""
