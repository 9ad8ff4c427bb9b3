-- uses: customer_rfm
SELECT customer_unique_id, recency_days, frequency, monetary FROM customer_rfm
