-- Active sources numbered in configured run order.
SELECT source, country,
       CAST(row_number() OVER (ORDER BY sort ASC NULLS LAST, source ASC) AS INTEGER) AS run_order
FROM tenants WHERE isactive = 'Y'
