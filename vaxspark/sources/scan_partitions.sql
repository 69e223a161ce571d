SELECT dt_vacina, ds_vacina, co_dose_vacina, ds_dose_vacina, sg_uf_paciente, co_municipio_paciente,
       tp_sexo_paciente, co_raca_cor_paciente, nu_idade_paciente, co_vacina_categoria_atendimento,
       ds_vacina_categoria_atendimento, co_vacina_grupo_atendimento, ds_vacina_grupo_atendimento
FROM dose_records
WHERE uf IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA',
             'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO', 'XX')
  AND ano IN ('2025', '2026')
  AND mes IN ('01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')
