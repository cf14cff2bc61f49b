WITH uses(column_name, expected_family, code) AS (
    SELECT 'batch_config_sts_sk', 'CONFIG_STS', batch_config_sts_sk FROM batch_config
    UNION ALL
    SELECT 'batch_txn_sts_sk', 'TXN_STS', batch_txn_sts_sk FROM batch_txn
    UNION ALL
    SELECT 'batch_txn_trgr_sts_cd_sk', 'TRGR_STS', batch_txn_trgr_sts_cd_sk FROM batch_txn
    UNION ALL
    SELECT 'batch_txn_excp_rsn_sk', 'EXCP_RSN', batch_txn_excp_rsn_sk FROM batch_txn
    UNION ALL
    SELECT 'batch_txn_dtl_excp_rsn_sk', 'EXCP_RSN', batch_txn_dtl_excp_rsn_sk
    FROM (SELECT DISTINCT * FROM batch_txn_dtl)
)
SELECT column_name, code, count(*) AS row_count, v.look_up_typ_val AS label,
       v.look_up_typ_cd AS family, f.look_up_typ_cd_desc AS family_desc,
       CASE WHEN v.look_up_typ_val_sk IS NULL THEN 'unknown'
            WHEN v.look_up_typ_cd = expected_family THEN 'ok'
            ELSE 'wrong_family' END AS verdict
FROM uses
LEFT JOIN look_up_typ_val v ON v.look_up_typ_val_sk = code
LEFT JOIN look_up_typ_cd f ON f.look_up_typ_cd = v.look_up_typ_cd
WHERE code IS NOT NULL
GROUP BY ALL
