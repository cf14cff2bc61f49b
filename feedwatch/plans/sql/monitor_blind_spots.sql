WITH reasons(batch_config_sk, reason) AS (
    SELECT batch_config_sk, 'check_off' FROM batch_config
    WHERE batch_config_excp_chk_ind IS DISTINCT FROM 'Y'
    UNION
    SELECT batch_config_sk, 'never_ran'
    FROM batch_config ANTI JOIN batch_txn USING (batch_config_sk)
    UNION
    SELECT batch_config_sk, 'no_deadline' FROM {{latest_batch_rows}} WHERE sla IS NULL
    UNION
    SELECT batch_config_sk, 'latest_is_rerun'
    FROM {{latest_batch_rows}} latest JOIN batch_txn other USING (batch_config_sk)
    WHERE other.batch_txn_wndw_end_dt > latest.batch_txn_wndw_end_dt
    UNION
    SELECT batch_config_sk, 'no_expected_files'
    FROM batch_config ANTI JOIN batch_config_dtl USING (batch_config_sk)
    UNION
    SELECT batch_config_sk, 'wrong_file_count' FROM batch_config f
    WHERE batch_config_cnt IS DISTINCT FROM
          (SELECT count(*) FROM batch_config_dtl e WHERE e.batch_config_sk = f.batch_config_sk)
    UNION
    SELECT batch_config_sk, 'repeated_file_name' FROM batch_config_dtl
    GROUP BY batch_config_sk, batch_config_dtl_src_file_nm
    HAVING count(batch_config_dtl_src_file_nm) > 1
)
SELECT batch_config_sk, reason, batch_config_nm
FROM reasons JOIN batch_config USING (batch_config_sk)
WHERE batch_config_sts_sk = 100003
