WITH windows AS {{proper_windows}}
SELECT w.batch_txn_sk, batch_config_sk, count(*) AS overlap_count,
       count(*) FILTER (w.begins = other.begins AND w.ends = other.ends) AS identical_count
FROM windows w JOIN windows other USING (batch_config_sk)
WHERE w.batch_txn_sk <> other.batch_txn_sk AND w.begins < other.ends AND other.begins < w.ends
GROUP BY ALL
