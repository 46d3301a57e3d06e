SELECT ncodpers, max(fecha_dato) AS last_seen, arg_max(held, fecha_dato) AS products
FROM {{holdings}}
WHERE fecha_dato < DATE '2016-06-01'
    AND ncodpers NOT IN (SELECT ncodpers FROM bank_snapshots WHERE strftime(fecha_dato, '%Y%m') = '201606')
GROUP BY ncodpers
