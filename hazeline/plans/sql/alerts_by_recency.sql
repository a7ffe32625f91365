SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, alert_id) AS recency_rank, *
FROM alerts
