SELECT loan_id,
    CASE WHEN payment_ratio < 0.02 THEN 2 WHEN payment_ratio < 0.04 THEN 1 WHEN payment_ratio < 0.09 THEN 0
        WHEN payment_ratio < 0.4 THEN -1 WHEN payment_ratio < 1.5 THEN -2 ELSE -3 END AS payment_points,
    CASE WHEN dependents_ratio < 0.015 THEN 2 WHEN dependents_ratio < 0.04 THEN 1 WHEN dependents_ratio < 0.1 THEN 0
        WHEN dependents_ratio < 0.3 THEN -1 WHEN dependents_ratio < 2 THEN -2 ELSE -3 END AS dependents_points,
    CASE WHEN total_income < 4000 THEN -1 WHEN total_income < 13000 THEN 0 ELSE 1 END
        + CASE WHEN applicant_income < 2000 THEN -1 WHEN applicant_income < 10000 THEN 0 ELSE 1 END AS income_points,
    if(property_area = 'Semiurban', 0, 1) + if(education = 'Not Graduate', 1, -1)
        + if(prepared.credit_history = 1, 1, -1) + if(prepared.married = 'Yes', 1, 0) AS profile_points,
    payment_points + dependents_points + income_points + profile_points AS score
FROM {{loan_preparation}} prepared JOIN loan_applications USING (loan_id)
