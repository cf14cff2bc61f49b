SELECT batch_txn_sk, batch_config_sk, s.look_up_typ_val AS status_label,
       t.look_up_typ_val AS trigger_label, r.look_up_typ_val AS reason_label
FROM batch_txn
LEFT JOIN look_up_typ_val s ON s.look_up_typ_val_sk = batch_txn_sts_sk
LEFT JOIN look_up_typ_val t ON t.look_up_typ_val_sk = batch_txn_trgr_sts_cd_sk
LEFT JOIN look_up_typ_val r ON r.look_up_typ_val_sk = batch_txn_excp_rsn_sk
