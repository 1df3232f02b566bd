SELECT DISTINCT * FROM {{ fact_payment }}
