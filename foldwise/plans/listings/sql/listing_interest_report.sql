WITH labelled AS (SELECT *, created::TIMESTAMP AS moment FROM listings WHERE interest_level IS NOT NULL),
busiest AS (SELECT manager_id FROM labelled GROUP BY manager_id ORDER BY count(*) DESC, manager_id LIMIT 10),
buckets AS (
    SELECT interest_level, strftime(moment, '%Y-%m-%d') AS "date", month(moment)::VARCHAR AS "month",
        dayname(moment) AS "weekday", hour(moment)::VARCHAR AS "hour", coalesce(bedrooms::VARCHAR, 'NA') AS bedrooms,
        CASE WHEN manager_id IN (SELECT manager_id FROM busiest) THEN manager_id END AS manager
    FROM labelled
)
SELECT dimension, bucket, interest_level, count(*) AS n,
    (sum(count(*)) OVER (PARTITION BY dimension, bucket))::BIGINT AS bucket_total, n / bucket_total AS share
FROM (UNPIVOT buckets ON COLUMNS(* EXCLUDE (interest_level)) INTO NAME dimension VALUE bucket)
GROUP BY dimension, bucket, interest_level
