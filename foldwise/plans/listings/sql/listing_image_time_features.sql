WITH usable AS (
    SELECT listing_id, CASE WHEN time_stamp BETWEEN 0 AND 253402300799 THEN time_stamp END AS seconds,
        make_timestamp(seconds * 1000000) AS moment
    FROM listings
)
SELECT listing_id,
    ((max(seconds) OVER () - seconds) // 86400)::INT AS img_days_passed,
    month(moment)::INT AS img_month,
    week(moment)::INT AS img_week,
    day(moment)::INT AS img_day,
    (isodow(moment) - 1)::INT AS img_weekday,
    dayofyear(moment)::INT AS img_day_of_year,
    hour(moment)::INT AS img_hour,
    1 + (day(moment) >= 10)::INT + (day(moment) >= 20)::INT AS img_month_third
FROM usable
