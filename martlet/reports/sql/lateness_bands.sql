FROM (
    VALUES
        (1, 'On-time / early', '-infinity'::DOUBLE, 0),
        (2, '1–3 days late', 0, 3),
        (3, '4–7 days late', 3, 7),
        (4, '8–14 days late', 7, 14),
        (5, '15–30 days late', 14, 30),
        (6, '30+ days late', 30, 'infinity'::DOUBLE)
) AS bands (band, bucket, above, up_to)
