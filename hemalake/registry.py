"""Column names, thresholds and business rules for the child-health registry.

Source files use mixed-case column names; stored tables use the same names in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

LABEL = "target"
ROW_ID = "row_id"
SOURCE_FILE = "source_file"
RECEIVED_AT = "received_at"

# Inclusion criteria: children under five with a physiologically plausible hemoglobin reading (g/dL).
MAX_AGE_MONTHS = 59.99
HEMOGLOBIN_RANGE = (4, 20)
MONTHS_PER_AGE_UNIT = {"A": 12}

# A child under five is classified as anemic below this altitude-corrected hemoglobin level (g/dL).
ANEMIA_HEMOGLOBIN_THRESHOLD = 11.0

# (substring, label) pairs matched against the upper-cased diagnosis. The first match wins.
LABEL_RULES = (("NORMAL", 0), ("ANEMIA", 1), ("85018", 1))

# District lookup table columns: the district code, the place names and the measures used to enrich records.
DISTRICT_CODE = "inei"
PLACE_NAMES = ("departamento", "provincia", "distrito")
DISTRICT_MEASURES = (
    "altitude",
    "latitude",
    "longitude",
    "idh_2019",
    "pct_pobreza_total",
)

# Enrollment flags: cash transfer, health insurance and school meals.
SOCIAL_PROGRAMS = ("juntos", "sis", "qaliwarma")

# Columns known to cause target leakage, and name substrings that flag potential leakage in other columns.
LEAKAGE_COLUMNS = ("Hemoglobina", "Hbc", "Dx_anemia")
LEAKAGE_NAME_SUBSTRINGS = ("hemo", "hb", "anemia", "diagnostico", "dx")

# Identifiers, place names, dates and helper columns that are not useful as model features.
PRUNED_COLUMNS = (
    "Microred",
    "EESSS",
    "Dist_EESS",
    "UbigeoPN",
    "ProvinciaPN",
    "DistritoPN",
    "CentroPobladoPN",
    "FechaHemoglobina",
    "FechaAtencion",
    "FechaNacimiento",
    "DistritoREN",
    "UbigeoREN",
    "DISTRITO",
    "PROVINCIA",
    "DEPARTAMENTO",
    "id_ubigeo",
    "inei",
    "departamento",
    "provincia",
    "distrito",
    "Latitud_Origen",
    "Longitud_Origen",
    "Tipo_edad",
)

# Record IDs, export flags and codes, for which summary statistics are meaningless.
ID_PREFIXES = ("id_",)
ID_NAMES = ("PK_REGISTRO", "sw")
CODE_COLUMNS = ("UbigeoPN", "UbigeoREN", "Diagnostico")

# The two training datasets, their cohort tables, the national dataset's columns, and the model families.
GLOBAL_DATASET = "Masivo"
REGIONAL_DATASET = "Regional"
COHORT_TABLES = {GLOBAL_DATASET: "global_cohort", REGIONAL_DATASET: "regional_cohort"}
GLOBAL_COLUMNS = ("edadmeses", "sexo", LABEL, *DISTRICT_MEASURES)
LOGISTIC_MODEL = "RegresionLogistica"
TREE_MODEL = "ArbolDecision"

# The fill value for missing categorical values, and the seed for all pseudo-random operations.
UNKNOWN_CATEGORY = "DESCONOCIDO"
SEED = 42


def to_stored_names(names: Iterable[str]) -> tuple[str, ...]:
    """Convert header names to the lower-case column names used in stored tables."""
    return tuple(name.lower() for name in names)


@dataclass(frozen=True, eq=False)
class SourceLayout:
    """File format and schema of one of the three source types. Column names are cased as in the source files."""

    table: str
    kind: str
    separator: str
    header: tuple[str, ...]
    required: tuple[str, ...]
    optional: tuple[str, ...]
    renames: Mapping[str, str]
    measurements: tuple[str, ...]
    district_code: str | None

    @property
    def stored_renames(self) -> dict[str, str]:
        return {old.lower(): new.lower() for old, new in self.renames.items()}

    @property
    def place_key(self) -> tuple[str, ...]:
        """Stored columns forming the district join key: the district code if present, else the three place names."""
        return (self.district_code.lower(),) if self.district_code else PLACE_NAMES


VISITS = SourceLayout(
    table="visits",
    kind="regional",
    separator=",",
    header=(
        "sw",
        "Red",
        "Microred",
        "EESSS",
        "Dist_EESS",
        "Sexo",
        "FechaNacimiento",
        "EdadMeses",
        "UbigeoPN",
        "ProvinciaPN",
        "DistritoPN",
        "CentroPobladoPN",
        "Juntos",
        "SIS",
        "Qaliwarma",
        "FechaAtencion",
        "FechaHemoglobina",
        "Hemoglobina",
        "UbigeoREN",
        "DistritoREN",
        "AlturaREN",
        "Hbc",
        "Dx_anemia",
    ),
    required=("EdadMeses", "UbigeoREN"),
    optional=("Sexo", "Hemoglobina", "Dx_anemia"),
    renames={},
    measurements=(
        "EdadMeses",
        "Hemoglobina",
        "Hbc",
        "AlturaREN",
        "Juntos",
        "SIS",
        "Qaliwarma",
    ),
    district_code="UbigeoREN",
)

DIAGNOSES = SourceLayout(
    table="diagnoses",
    kind="diagnoses",
    separator=";",
    header=(
        "PK_REGISTRO",
        "GENERO",
        "EDAD_REGISTRO",
        "DIAGNOSTICO",
        "GRADO_SEVERIDAD",
        "DEPARTAMENTO",
        "PROVINCIA",
        "DISTRITO",
        "LATITUD",
        "LONGITUD",
    ),
    required=("EDAD_REGISTRO", "DEPARTAMENTO", "PROVINCIA", "DISTRITO"),
    optional=("GENERO", "DIAGNOSTICO"),
    renames={
        "EDAD_REGISTRO": "EdadMeses",
        "GENERO": "Sexo",
        "DIAGNOSTICO": "Dx_anemia",
        "LATITUD": "Latitud_Origen",
        "LONGITUD": "Longitud_Origen",
    },
    measurements=("EDAD_REGISTRO", "LATITUD", "LONGITUD"),
    district_code=None,
)

SCREENINGS = SourceLayout(
    table="screenings",
    kind="screenings",
    separator=",",
    header=(
        "id_persona",
        "Edad",
        "Tipo_edad",
        "Sexo",
        "Diagnostico",
        "id_ubigeo",
        "id_eess",
    ),
    required=("Edad", "id_ubigeo"),
    optional=("Tipo_edad", "Sexo", "Diagnostico"),
    renames={"Edad": "EdadMeses", "Diagnostico": "Dx_anemia"},
    measurements=("Edad",),
    district_code="id_ubigeo",
)

LAYOUTS = (VISITS, DIAGNOSES, SCREENINGS)
