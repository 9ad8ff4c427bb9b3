SELECT * FROM raw_sellers
