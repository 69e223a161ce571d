SELECT SP_NAIH, SP_CIDPRI, SP_DTINTER, SP_DTSAIDA, SP_M_PAC, SP_PROCREA, SP_QTD_ATO, SP_VALATO, uf, ano,
       CAST(NULL AS VARCHAR) AS N_AIH, CAST(NULL AS VARCHAR) AS DIAG_PRINC, CAST(NULL AS VARCHAR) AS DT_INTER,
       CAST(NULL AS VARCHAR) AS DT_SAIDA, CAST(NULL AS VARCHAR) AS MUNIC_RES, CAST(NULL AS INTEGER) AS IDADE,
       CAST(NULL AS VARCHAR) AS SEXO, CAST(NULL AS INTEGER) AS MORTE, CAST(NULL AS DOUBLE) AS VAL_TOT
FROM admission_acts
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), uf, ano,
       N_AIH, DIAG_PRINC, DT_INTER, DT_SAIDA, MUNIC_RES, IDADE, SEXO, MORTE, VAL_TOT
FROM admission_stays
