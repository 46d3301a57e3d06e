SELECT deal_id, month_key, week_key,
    count(*) OVER (PARTITION BY month_key) AS month_count,
    count(*) OVER (PARTITION BY week_key) AS week_count,
    count(sub_area) OVER (PARTITION BY month_key, sub_area) AS area_month_count,
    count(sub_area) OVER (PARTITION BY week_key, sub_area) AS area_week_count,
    count(sub_area || metro_km_avto) OVER (PARTITION BY month_key, sub_area, metro_km_avto) AS building_month_count,
    count(sub_area || metro_km_avto) OVER (PARTITION BY week_key, sub_area, metro_km_avto) AS building_week_count
FROM (
    SELECT *, strftime(deal_date, '%Y%m')::INT AS month_key, (year(deal_date) * 100 + week(deal_date))::INT AS week_key
    FROM flat_deals
)
