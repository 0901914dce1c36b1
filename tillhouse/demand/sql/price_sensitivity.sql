WITH moments AS (
    SELECT store_id, sku, count(*) AS days, var_samp(x) AS var_price, var_samp(units) AS var_units,
           var_samp(p) AS var_promo, covar_samp(x, units) AS cov_price_units, covar_samp(x, p) AS cov_price_promo,
           covar_samp(p, units) AS cov_promo_units
    FROM (SELECT DISTINCT *, price_cents / 100 AS x, on_promo::INT AS p FROM shelf_days WHERE price_cents IS NOT NULL)
    GROUP BY ALL HAVING days >= 2
)
SELECT *, if(var_price > 1e-18, -cov_price_units / var_price, NULL) AS units_per_dollar_cut,
       if(var_price > 1e-18 AND var_units > 0, cov_price_units / sqrt(var_price * var_units), NULL) AS price_units_corr,
       var_price > 1e-18 AND var_promo > 0 AND cov_price_promo ^ 2 < (1 - 1e-9) * var_price * var_promo AS separable,
       if(separable, -(var_promo * cov_price_units - cov_price_promo * cov_promo_units)
                     / (var_price * var_promo - cov_price_promo ^ 2), NULL) AS price_effect,
       (cov_promo_units + price_effect * cov_price_promo) / var_promo AS promo_effect
FROM moments
