SELECT N_AIH, DIAG_PRINC, DT_INTER, uf AS sg_uf_paciente, CAST(ano AS INTEGER) AS ano FROM admission_stays
