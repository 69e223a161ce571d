SELECT d.co_documento, d.sg_uf_paciente, s.regiao
FROM dose_records d LEFT JOIN state_dim s ON s.sg_uf_paciente = d.sg_uf_paciente
