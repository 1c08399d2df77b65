-- Monthly customer invoicing per currency with counts of missing or zero rates.
SELECT CAST(date_trunc('month', date_invoice) AS DATE) AS month, currency,
       CAST(sum(CASE WHEN type = 'out_refund' THEN -amount_total ELSE amount_total END) AS DECIMAL(38, 4)) AS amount,
       CAST(sum(CASE WHEN type = 'out_refund' THEN -1 ELSE 1 END
                * CASE WHEN currency = 'JPY' THEN amount_total ELSE coalesce(amount_total * exchange_rate, 0) END)
            AS DECIMAL(38, 12)) AS amount_base,
       count(*) FILTER (WHERE currency <> 'JPY' AND (exchange_rate IS NULL OR exchange_rate = 0)) AS missing_rate
FROM invoice
WHERE type IN ('out_invoice', 'out_refund') AND state NOT IN ('draft', 'cancel') AND date_invoice IS NOT NULL
GROUP BY 1, 2
