"""Batch and streaming readers for the registry's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemalake.sources.folders import glob_escaped

# By default a stream skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

_MEASURES_DDL = "altitude double, latitude double, longitude double, idh_2019 double, pct_pobreza_total double"

STREAM_SCHEMAS = {
    "visits": """
        source_file string, sw bigint, red string, microred string, eesss string, dist_eess string,
        sexo string, fechanacimiento string, edadmeses string, ubigeopn string, provinciapn string,
        distritopn string, centropobladopn string, juntos bigint, sis bigint, qaliwarma bigint,
        fechaatencion string, fechahemoglobina string, hemoglobina string, ubigeoren string,
        distritoren string, alturaren double, hbc double, dx_anemia string, received_at timestamp""",
    "diagnoses": """
        pk_registro bigint, genero string, edad_registro string, diagnostico string, grado_severidad string,
        departamento string, provincia string, distrito string, latitud double, longitud double,
        received_at timestamp""",
    "screenings": """
        id_persona bigint, edad string, tipo_edad string, sexo string, diagnostico string, id_ubigeo string,
        id_eess bigint, received_at timestamp""",
    "new_children": f"""
        row_id bigint, sw bigint, red string, sexo string, edadmeses double, juntos bigint, sis bigint,
        qaliwarma bigint, alturaren double, {_MEASURES_DDL}, received_at timestamp""",
    "past_scores": """
        case_id bigint, dataset string, model_name string, sexo string, edadmeses double, target int,
        score double""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of Parquet files."""
    return spark.read.parquet(glob_escaped(table_path(data_dir, name)))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream the table's files in size-limited micro-batches, including files added later."""
    # A glob pattern can match a single file, whereas a plain path would have to be a folder.
    pattern = f"{glob_escaped(str(data_dir))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(pattern)
