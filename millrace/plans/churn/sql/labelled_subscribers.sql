SELECT subscriber_id, coalesce(churn = 'Yes', false)::INT AS label, tenure::DOUBLE AS tenure,
       CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly,
       CASE WHEN regexp_full_match(total_charges, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(total_charges AS DOUBLE) END AS total,
       [gender, senior_citizen, partner, dependents, phone_service, multiple_lines, internet_service, online_security,
        online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract_term,
        paperless_billing, payment_method] AS categories
FROM subscribers
