SELECT dt_vacina, ds_vacina, co_dose_vacina, ds_dose_vacina, sg_uf_paciente, co_municipio_paciente,
       tp_sexo_paciente, co_raca_cor_paciente, nu_idade_paciente, co_vacina_categoria_atendimento,
       ds_vacina_categoria_atendimento, co_vacina_grupo_atendimento, ds_vacina_grupo_atendimento
FROM dose_records WHERE uf = 'SP' AND ano = '2025' AND mes = '05'
