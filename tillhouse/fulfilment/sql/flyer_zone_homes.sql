SELECT flyer_id, home_id, [5, 2, 1][1 + (x1 = x2)::INT + (y1 = y2)::INT] AS npoints,
       abs(x1::BIGINT - x2) * abs(y1::BIGINT - y2) AS area_m2
FROM flyers
LEFT JOIN homes ON x_m > least(x1, x2) AND x_m < greatest(x1, x2) AND y_m > least(y1, y2) AND y_m < greatest(y1, y2)
