-- Monthly posted payment totals per journal and payment type.
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.journal_id, p.payment_type,
       coalesce(j.feed_payment_type, '') AS feed_payment_type, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38, 4)) AS amount,
       CAST(sum(CASE WHEN p.currency = 'JPY' THEN p.amount ELSE coalesce(p.amount * p.exchange_rate, 0) END)
            AS DECIMAL(38, 12)) AS amount_jpy
FROM payment p LEFT JOIN journal j ON j.id = p.journal_id
WHERE p.state = 'posted'
GROUP BY 1, 2, 3, 4
