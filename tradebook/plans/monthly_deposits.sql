SELECT account_id, date_trunc('month', ts)::DATE AS month, count(*) AS n_deposits, sum(eur_amount) AS eur_amount
FROM deposits WHERE ts IS NOT NULL GROUP BY 1, 2
