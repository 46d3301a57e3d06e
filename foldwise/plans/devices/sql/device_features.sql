WITH phones AS {{phones}},
apps AS (SELECT DISTINCT device_id, app_id FROM phones JOIN device_events USING (device_id) JOIN app_events USING (event_id))
SELECT * FROM (
    SELECT device_id, 'brand:' || phone_brand AS feature FROM phones
    UNION SELECT device_id, 'model:' || phone_brand || '|' || device_model FROM phones
    UNION SELECT device_id, 'app:' || app_id FROM apps
    UNION SELECT device_id, 'label:' || label_id FROM apps JOIN app_labels USING (app_id)
) WHERE feature IS NOT NULL
