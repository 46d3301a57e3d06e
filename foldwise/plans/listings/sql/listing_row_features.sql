SELECT listing_id,
    coalesce(len(photos), 0)::INT AS num_photos,
    coalesce(len(features), 0)::INT AS num_features,
    coalesce(len(string_split(description, ' ')), 0)::INT AS num_description_words,
    bedrooms + bathrooms AS bed_bath_sum,
    bedrooms - bathrooms AS bed_bath_diff,
    price / nullif(bedrooms, 0) AS price_per_bed,
    price / nullif(bathrooms, 0) AS price_per_bath,
    price / nullif(bedrooms + bathrooms, 0) AS price_per_room,
    bedrooms / nullif(bathrooms, 0) AS bed_per_bath,
    bedrooms / nullif(bedrooms + bathrooms, 0) AS beds_share,
    year(moment)::INT AS created_year,
    quarter(moment)::INT AS created_quarter,
    month(moment)::INT AS created_month,
    week(moment)::INT AS created_week,
    day(moment)::INT AS created_day,
    dayofyear(moment)::INT AS created_day_of_year,
    (isodow(moment) - 1)::INT AS created_weekday,
    hour(moment)::INT AS created_hour,
    (isodow(moment) >= 6)::INT AS created_weekend,
    (epoch(moment) - epoch(TIMESTAMP '1899-12-30')) / 86400 AS created_serial
FROM (SELECT *, created::TIMESTAMP AS moment FROM listings)
