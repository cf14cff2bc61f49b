WITH counted AS (
    SELECT batch_config_sk, count(*) AS triggers,
           count(*) FILTER (batch_txn_trgr_sts_cd_sk = 100015) AS failures,
           max(upd_dttm) FILTER (batch_txn_trgr_sts_cd_sk = 100015) AS last_failure
    FROM batch_txn
    WHERE batch_txn_trgr_sts_cd_sk IN (100014, 100015)
    GROUP BY ALL
)
SELECT batch_config_sk, batch_config_trgt_app,
       (row_number() OVER ranking)::INTEGER AS failure_rank,
       triggers, failures, failures / triggers AS failure_share, last_failure
FROM counted JOIN batch_config USING (batch_config_sk)
WHERE failures > 0
WINDOW ranking AS (PARTITION BY batch_config_trgt_app ORDER BY failures DESC, batch_config_sk)
QUALIFY failure_rank <= 10
