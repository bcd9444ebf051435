WITH entries AS MATERIALIZED ({{in_time_order}} FROM ({{distinct_trades}}))
SELECT * FROM ({{ledger}})
