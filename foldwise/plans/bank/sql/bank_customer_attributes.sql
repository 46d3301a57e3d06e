WITH trimmed AS (
    SELECT DISTINCT ncodpers, fecha_dato, fecha_alta,
        nullif(nullif(regexp_replace(
            COLUMNS('^(sexo|age|antiguedad|renta|nomprov|indrel_1mes)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ), ''), 'NA') AS '\1'
    FROM bank_snapshots
),
parsed AS (
    SELECT * EXCLUDE (age, antiguedad, renta),
        CASE WHEN isfinite(try_cast(COLUMNS('^(age|antiguedad|renta)$') AS DOUBLE))
            THEN try_cast(COLUMNS('^(age|antiguedad|renta)$') AS DOUBLE) END AS '\1'
    FROM trimmed
),
filled AS (
    SELECT * REPLACE (
        coalesce(age, 40) AS age, coalesce(antiguedad, 0) AS antiguedad,
        coalesce(renta, CASE WHEN nomprov IS NOT NULL THEN avg(renta) OVER (PARTITION BY nomprov) END, 103689) AS renta
    ) FROM parsed
)
SELECT ncodpers, fecha_dato,
    round_even((least(greatest(age, 20), 90) - 20) / 70, 4) AS age_scaled,
    round_even(least(greatest(antiguedad, 0), 256) / 256, 4) AS seniority_scaled,
    least(greatest(renta, 0), 1500000) / 1500000 AS income_scaled,
    CASE WHEN sexo IS NULL THEN 2 WHEN sexo = 'V' THEN 0 WHEN sexo = 'H' THEN 1 END AS sex_code,
    CASE WHEN indrel_1mes IS NULL THEN 0 WHEN indrel_1mes = 'P' THEN 5
        WHEN regexp_full_match(indrel_1mes, '[1-4](\.0)?') THEN left(indrel_1mes, 1)::INT END AS relation_code,
    (age > 28 - CASE WHEN sexo = 'V' THEN 2 ELSE 0 END - (renta <= 101850)::INT)::INT AS marriage_index,
    (fecha_dato - coalesce(fecha_alta, DATE '2012-07-01'))::INT AS days_in
FROM filled
