"""Declared schemas of every table the library reads or writes.

Raw scans always use these instead of inference, so a folder layout change
(or a Hive partition value such as ``mes=05``) never changes a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _I, _L, _D = StringType(), IntegerType(), LongType(), DoubleType()

# The 13 dose columns the analysis projects from the registry.
DOSE_COLUMNS = (
    "dt_vacina",
    "ds_vacina",
    "co_dose_vacina",
    "ds_dose_vacina",
    "sg_uf_paciente",
    "co_municipio_paciente",
    "tp_sexo_paciente",
    "co_raca_cor_paciente",
    "nu_idade_paciente",
    "co_vacina_categoria_atendimento",
    "ds_vacina_categoria_atendimento",
    "co_vacina_grupo_atendimento",
    "ds_vacina_grupo_atendimento",
)

# Folder keys of the raw dose layout ano=/mes=/uf=.
DOSE_FOLDER_KEYS = ("ano", "mes", "uf")

RAW_DOSES = _struct(
    ("co_documento", _S),
    *((name, _S) for name in DOSE_COLUMNS),
    ("dt_entrada_rnds", TimestampType()),
    ("ano", _S),
    ("mes", _S),
    ("uf", _S),
)

ADMISSION_ACTS = _struct(
    ("SP_NAIH", _S),
    ("SP_CIDPRI", _S),
    ("SP_DTINTER", _S),
    ("SP_DTSAIDA", _S),
    ("SP_M_PAC", _S),
    ("SP_PROCREA", _S),
    ("SP_QTD_ATO", _I),
    ("SP_VALATO", _D),
    ("uf", _S),
    ("ano", _S),
)

ADMISSION_STAYS = _struct(
    ("N_AIH", _S),
    ("DIAG_PRINC", _S),
    ("DT_INTER", _S),
    ("DT_SAIDA", _S),
    ("MUNIC_RES", _S),
    ("IDADE", _I),
    ("SEXO", _S),
    ("MORTE", _I),
    ("VAL_TOT", _D),
    ("uf", _S),
    ("ano", _S),
)

DEATH_RECORDS = _struct(
    ("CONTADOR", _L),
    ("CAUSABAS", _S),
    ("DTOBITO", _S),
    ("CODMUNRES", _S),
    ("IDADE", _S),
    ("SEXO", _S),
    ("RACACOR", _S),
    ("LOCOCOR", _S),
    ("uf", _S),
    ("ano", _S),
)

STATE_DIM = _struct(
    ("sg_uf_paciente", _S),
    ("estado", _S),
    ("regiao", _S),
    ("populacao", _L),
)

# Prepared dose rows: the 13 columns typed, plus the derived columns.
PREPARED_DOSES = _struct(
    ("dt_vacina", DateType()),
    *((name, _S) for name in DOSE_COLUMNS[1:8]),
    ("nu_idade_paciente", _I),
    *((name, _S) for name in DOSE_COLUMNS[9:]),
    ("faixa_etaria", _S),
    ("regiao", _S),
    ("mes", _I),
    ("ano_vacina", _I),
    ("mes_ano", _S),
)

# Prepared rows as stored, with the folder keys they came from.
PREPARED_STORE = StructType(
    PREPARED_DOSES.fields + [StructField("ano", _S, True), StructField("uf", _S, True)]
)

# One results row per state, vaccination year and month.
RESULTS = _struct(
    ("sg_uf_paciente", _S),
    ("ano_vacina", _I),
    ("mes", _I),
    ("total_doses", _L),
    ("internacoes", _L),
    ("obitos", _L),
)

# The results CSV is read with numbers as doubles, because a writer may have
# stored counts as ``376.0``; they are cast back to integers after the read.
RESULTS_CSV_READ = _struct(
    ("sg_uf_paciente", _S),
    ("ano_vacina", _D),
    ("mes", _D),
    ("total_doses", _D),
    ("internacoes", _D),
    ("obitos", _D),
)

# Results rows with the run year (the folder year the doses were loaded from).
RUN_RESULTS = StructType([StructField("ano_execucao", _I, True)] + RESULTS.fields)

# The 13 projected raw dose columns, as stored.
RAW_DOSE_PROJECTION = StructType([f for f in RAW_DOSES.fields if f.name in DOSE_COLUMNS])
