WITH owned AS (
    SELECT event_id, event_time, device_model, coalesce(phone_brand, 'NA') AS raw_brand,
        raw_brand || '|' || coalesce(device_model, 'NA') AS raw_phone
    FROM device_events LEFT JOIN {{phones}} USING (device_id)
),
pooled AS (
    SELECT *,
        if(count(*) OVER (PARTITION BY raw_brand) = 1, '9999999', raw_brand) AS brand,
        if(count(*) OVER (PARTITION BY raw_phone) = 1, '9999999', raw_phone) AS phone
    FROM owned
)
SELECT event_id, year(event_time)::INT AS event_year, month(event_time)::INT AS event_month, day(event_time)::INT AS event_day,
    (isodow(event_time) >= 6)::INT AS is_weekend,
    CASE WHEN regexp_full_match(device_model, '[^ ]+ [0-9]{1,9}') THEN split_part(device_model, ' ', 2)::INT ELSE 0 END AS model_code,
    brand, phone,
    (dense_rank() OVER (ORDER BY brand) - 1)::INT AS brand_index,
    (count(DISTINCT brand) OVER () + dense_rank() OVER (ORDER BY phone) - 1)::INT AS phone_index
FROM pooled
