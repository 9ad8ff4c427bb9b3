-- uses: parsed_records
SELECT
    fields[1] AS order_id,
    fields[2] AS customer_id,
    fields[3] AS order_status,
    fields[4]::TIMESTAMP AS order_purchase_ts,
    fields[5]::TIMESTAMP AS order_approved_ts,
    fields[6]::TIMESTAMP AS order_delivered_carrier_ts,
    fields[7]::TIMESTAMP AS order_delivered_customer_ts,
    fields[8]::TIMESTAMP AS order_estimated_delivery_ts
FROM parsed_records
WHERE source_name = 'orders' AND verdict = 'loaded'
