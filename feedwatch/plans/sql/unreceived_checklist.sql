SELECT * FROM {{checklist}} WHERE NOT file_rcvd
