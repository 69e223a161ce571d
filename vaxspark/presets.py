"""Default parameters of the influenza campaign analysis.

Every operator takes these as keyword arguments, so another vaccine, period
or code list is a matter of passing other values.
"""

from __future__ import annotations

# Study period, compared as text against the raw ``dt_vacina`` column.
STUDY_START = "2025-05-01"
STUDY_END = "2026-05-31"

# Run years of the national job (the folder year ``ano``).
RUN_YEARS = (2025, 2026)

# Substrings searched in the upper-cased vaccine name.
VACCINE_TERMS = ("INFLUENZA", "GRIPE")

# ICD-10 prefixes: influenza only, and influenza plus pneumonia.
ICD_INFLUENZA = ("J10", "J11")
ICD_INFLUENZA_WIDE = ("J09", "J10", "J11", "J12", "J13", "J14", "J15", "J16", "J17", "J18")

# Age bands as (exclusive upper bound, label); ages at or above the last bound
# fall in AGE_BAND_TOP.  Ordered by age.
AGE_BANDS = (
    (5, "0-4"),
    (12, "5-11"),
    (18, "12-17"),
    (30, "18-29"),
    (40, "30-39"),
    (50, "40-49"),
    (60, "50-59"),
)
AGE_BAND_TOP = "60+"
AGE_BAND_ORDER = tuple(label for _, label in AGE_BANDS) + (AGE_BAND_TOP,)

# Race codes of the registry and their descriptions (report form).
RACE_LABELS = {"1": "Branca", "2": "Preta", "3": "Amarela", "4": "Parda", "5": "Indígena"}
RACE_OTHER = "Sem informação"

# Dashboard form: the unknown code has its own label, anything else is other.
RACE_LABELS_DASHBOARD = {**RACE_LABELS, "99": "Sem info"}
RACE_OTHER_DASHBOARD = "Outros"

# The 27 federative units in alphabetical order.
STATE_CODES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO",
    "MA", "MG", "MS", "MT", "PA", "PB", "PE", "PI", "PR",
    "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# The daily mean of the summary divides by this many days, whatever was loaded.
CAMPAIGN_DAYS = 395

# Value of a region or cohort parameter that means "no filter".
ALL = "Todas"

# Preferred column name -> alternative name found in some extracts.
ALTERNATIVE_NAMES = (
    ("sg_uf_paciente", "sg_uf"),
    ("tp_sexo_paciente", "co_sexo"),
    ("co_raca_cor_paciente", "co_raca_cor"),
    ("co_municipio_paciente", "co_municipio_ibge"),
    ("ano_vacina", "ano"),
)

# Grouping key of the results table.
RESULT_KEY = ("sg_uf_paciente", "ano_vacina", "mes")
