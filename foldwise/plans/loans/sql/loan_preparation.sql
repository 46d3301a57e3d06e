WITH defaults AS (
    SELECT * REPLACE (
        coalesce(gender, 'Male') AS gender, coalesce(married, 'Yes') AS married, coalesce(dependents, '0') AS dependents,
        coalesce(self_employed, 'No') AS self_employed, coalesce(loan_amount_term, 360) AS loan_amount_term,
        coalesce(credit_history, 2) AS credit_history
    ) FROM loan_applications
),
filled AS (
    SELECT loan_id, gender, married, dependents, self_employed, loan_amount_term, credit_history,
        coalesce(loan_amount, CASE WHEN education IS NOT NULL THEN median(loan_amount) OVER peers END) AS loan_amount,
        applicant_income::BIGINT + coapplicant_income AS total_income
    FROM defaults WINDOW peers AS (PARTITION BY self_employed, education)
)
SELECT *,
    CASE WHEN loan_amount > 0 THEN ln(loan_amount) END AS loan_amount_log,
    CASE WHEN total_income > 0 THEN ln(total_income) END AS total_income_log,
    loan_amount / nullif(total_income, 0) AS loan_income_ratio,
    loan_amount * 1000 / nullif(loan_amount_term * total_income, 0) AS payment_ratio,
    loan_amount * 1000 * CASE dependents WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3+' THEN 3 END
        / nullif(loan_amount_term * total_income, 0) AS dependents_ratio
FROM filled
