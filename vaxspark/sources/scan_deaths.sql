SELECT CONTADOR, CAUSABAS, DTOBITO, uf AS sg_uf_paciente, CAST(ano AS INTEGER) AS ano FROM death_records
