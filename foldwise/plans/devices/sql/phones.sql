SELECT * FROM devices QUALIFY line_no = min(line_no) OVER (PARTITION BY device_id)
