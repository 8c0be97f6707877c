"""Resolves records with misspelled or missing place names to a single district.

Blocking avoids a cross join with the register. Two edits leave at least one of the three names unchanged, so fuzzy
matching only considers districts that share a name. Spatial matching only considers the same or adjacent grid cells.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.functions.literals import constant_array, quoted
from hemalake.functions.text import normalize_name, to_number
from hemalake.operators.columns import require_columns
from hemalake.operators.lookup import Lookup
from hemalake.plans.districts import prepare_districts
from hemalake.registry import DISTRICT_CODE, PLACE_NAMES
from hemalake.runtime import materialize, run_concurrently

MAX_EDITS = len(PLACE_NAMES) - 1
EARTH_RADIUS_KM = 6371


def resolve_districts(
    diagnoses: DataFrame, districts: DataFrame, max_km: float = 10.0
) -> DataFrame:
    """Add ``match_type``, ``inei``, ``n_edits`` and ``distance_km`` to each record using the first matching rule.

    - ``exact``: all three normalized place names match a district.
    - ``spelling``: the district with the lowest total edit distance, at most two, ignoring accents and whitespace.
    - ``position``: the nearest district within a great-circle distance of ``max_km``.

    Unmatched records get ``none``. Ties are broken by lowest district code. A rule never matches on null inputs.
    """
    require_columns(
        diagnoses, [*PLACE_NAMES, "latitud", "longitud"], "The table of diagnoses"
    )
    register = prepare_districts(districts).filter(F.col(DISTRICT_CODE).isNotNull())
    coordinates = [
        to_number(F.col(name).cast("string")) for name in ("latitud", "longitud")
    ]
    name_lookup, grid_lookup = run_concurrently(
        diagnoses.sparkSession,
        lambda: _build_name_lookup(diagnoses, register),
        lambda: _build_grid_lookup(register, max_km),
    )
    with_name_match = name_lookup.join(diagnoses, PLACE_NAMES, match_nulls=False)
    fallback_cell = F.when(F.col("_named").isNull(), _grid_cell(*coordinates, max_km))

    def score_candidate(district: Column) -> Column:
        distance_km = haversine_km(
            *coordinates, district["latitude"], district["longitude"]
        )
        return F.when(
            distance_km <= max_km,
            F.struct(distance_km.alias("km"), district[DISTRICT_CODE].alias("code")),
        )

    with_candidates = grid_lookup.join(
        with_name_match.withColumn("_cube", fallback_cell), ["_cube"], match_nulls=False
    )
    match_columns = {
        "match_type": F.expr(
            "coalesce(_named.rule, nvl2(_nearest, 'position', 'none'))"
        ),
        DISTRICT_CODE: F.expr("coalesce(_named.code, _nearest.code)"),
        "n_edits": F.col("_named.n_edits"),
        "distance_km": F.col("_nearest.km"),
    }
    resolved = with_candidates.withColumn(
        "_nearest", F.array_min(F.transform("_around", score_candidate))
    ).withColumns(match_columns)
    return resolved.select(
        *map(quoted, dict.fromkeys([*diagnoses.columns, *match_columns]))
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""
    lat_term, lon_term = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (lat1 - lat2, lon1 - lon2)
    )
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.abs(lat_term + cos_lat_product * lon_term)))
    )


def _build_name_lookup(diagnoses: DataFrame, register: DataFrame) -> Lookup:
    """Map each distinct triple of raw place names to its best district match, ``_named``. Omit unmatched triples."""

    def explode_blocking_keys(df: DataFrame) -> DataFrame:
        names = [normalize_name(F.col(name)) for name in PLACE_NAMES]
        normalized = df.withColumns(
            {
                "names": F.array(*names),
                "bare": F.array(*map(_strip_accents_and_whitespace, names)),
            }
        )
        return normalized.dropna(subset=PLACE_NAMES).select(
            "*", F.posexplode("bare").alias("name_no", "name")
        )

    register_keys = explode_blocking_keys(register).selectExpr(
        "name_no", "name", f"struct({DISTRICT_CODE} code, names, bare) known"
    )
    diagnosis_keys = explode_blocking_keys(diagnoses.select(*PLACE_NAMES).distinct())
    edit_distances = (
        F.levenshtein(F.col("bare")[i], F.col("known.bare")[i], MAX_EDITS)
        for i in range(len(PLACE_NAMES))
    )
    exact_match = F.struct(
        F.lit("exact").alias("rule"),
        F.lit(None).cast("int").alias("n_edits"),
        "known.code",
    )
    fuzzy_match = F.struct(F.lit("spelling").alias("rule"), "n_edits", "known.code")
    best_matches = (
        Lookup.measured(materialize(register_keys))
        .join(diagnosis_keys, ["name_no", "name"], "inner", match_nulls=False)
        .withColumn(
            "n_edits", sum(F.nullif(distance, F.lit(-1)) for distance in edit_distances)
        )
        .filter(F.col("n_edits") <= MAX_EDITS)
        .groupBy(*PLACE_NAMES)
        .agg(
            F.min(
                F.when(F.col("names") == F.col("known.names"), exact_match).otherwise(
                    fuzzy_match
                )
            ).alias("_named")
        )
    )
    return Lookup.measured(materialize(best_matches))


def _strip_accents_and_whitespace(name: Column) -> Column:
    """Remove accents and whitespace. Uses a UDF because Spark has no built-in Unicode normalization."""

    @F.arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return F.regexp_replace(normalize_nfd(name), r"(?U)[\p{M}\s]", "")


def _build_grid_lookup(register: DataFrame, cell_size_km: float) -> Lookup:
    """Map each grid cell (``_cube``) to the distinct district locations in it or an adjacent cell (``_around``)."""
    locations = (
        register.groupBy("latitude", "longitude")
        .agg(F.min(DISTRICT_CODE).alias(DISTRICT_CODE))
        .dropna()
    )
    with_offsets = locations.withColumn(
        "step",
        F.explode(
            constant_array(itertools.product((-1, 0, 1), repeat=3), "array<int>")
        ),
    )
    neighbor_cell = F.zip_with(
        _grid_cell(F.col("latitude"), F.col("longitude"), cell_size_km),
        "step",
        lambda index, offset: index + offset,
    )
    candidates = with_offsets.groupBy(neighbor_cell.alias("_cube")).agg(
        F.collect_list(F.struct(*locations.columns)).alias("_around")
    )
    return Lookup.measured(materialize(candidates))


def _grid_cell(lat: Column, lon: Column, cell_size_km: float) -> Column:
    """Return a point's cell in a 3D grid. Unlike a lat/lon grid, it is uniform at the poles and the antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.array(
        *(
            F.floor(component * (EARTH_RADIUS_KM / cell_size_km))
            for component in unit_vector
        )
    )
