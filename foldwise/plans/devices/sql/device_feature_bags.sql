WITH numbered AS (SELECT *, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS number FROM {{device_features}}),
bags AS (
    SELECT device_id, list(feature ORDER BY feature) AS features, list(number ORDER BY number) AS feature_indices
    FROM numbered GROUP BY device_id
)
SELECT device_id, coalesce(features, []) AS features, coalesce(feature_indices, []) AS feature_indices,
    (SELECT count(DISTINCT feature) FROM numbered)::INT AS n_columns
FROM {{phones}} LEFT JOIN bags USING (device_id)
