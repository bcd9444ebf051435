WITH entries AS MATERIALIZED ({{in_booking_order}} FROM ({{distinct_trades}}))
SELECT * FROM ({{ledger}})
