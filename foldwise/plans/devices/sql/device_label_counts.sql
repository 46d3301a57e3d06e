SELECT device_id, label_id, count(DISTINCT app_id) AS n_apps, count(*) AS n_records
FROM device_events JOIN app_events USING (event_id) JOIN (SELECT DISTINCT app_id, label_id FROM app_labels) USING (app_id)
GROUP BY device_id, label_id
