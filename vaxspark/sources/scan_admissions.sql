SELECT SP_NAIH, SP_CIDPRI, SP_DTINTER, uf AS sg_uf_paciente, CAST(ano AS INTEGER) AS ano FROM admission_acts
