SELECT month, movement, CAST(sum(amount) AS BIGINT) AS mrr_change FROM ledger_entries GROUP BY ALL
