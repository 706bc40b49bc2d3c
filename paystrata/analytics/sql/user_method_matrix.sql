-- uses: layers
SELECT user_id,
       (sum(earned) FILTER (payment_method = 'card'))::DOUBLE AS card,
       (sum(earned) FILTER (payment_method = 'pse'))::DOUBLE AS pse,
       (sum(earned) FILTER (payment_method = 'cash'))::DOUBLE AS cash,
       (sum(earned) FILTER (payment_method = 'wallet'))::DOUBLE AS wallet,
       (sum(earned) FILTER (payment_method = 'bank_transfer'))::DOUBLE AS bank_transfer,
       (sum(earned) FILTER (
           coalesce(payment_method, '') NOT IN ('card', 'pse', 'cash', 'wallet', 'bank_transfer')
       ))::DOUBLE AS other_methods
FROM facts
GROUP BY user_id
