WITH fitted AS (
    SELECT *,
        quantile_cont(price, 0.99) OVER () AS top_price,
        [round(q, 12) FOR q IN quantile_cont(latitude, [0.005, 0.01, 0.99, 0.995]) OVER ()] AS north,
        [round(q, 12) FOR q IN quantile_cont(longitude, [0.005, 0.01, 0.99, 0.995]) OVER ()] AS east
    FROM listings
)
SELECT listing_id,
    least(price, top_price) AS price,
    CASE WHEN latitude IS NOT NULL THEN least(greatest(latitude, north[2]), north[3]) END AS latitude,
    CASE WHEN longitude IS NOT NULL THEN least(greatest(longitude, east[2]), east[3]) END AS longitude,
    coalesce(latitude > north[1] AND latitude < north[4] AND longitude > east[1] AND longitude < east[4], false) AS in_core
FROM fitted
