"""Input table schemas and column groups shared across the library's outputs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POSITION_KEYS = ["latitude", "longitude"]
POSITION_DAY_KEYS = [*POSITION_KEYS, "obs_day"]
POSITION_MONTH_KEYS = [*POSITION_KEYS, "month_start"]
STATION_MONTH_KEYS = ["gare_depart", "month_start"]
ROUTE_KEYS = ["gare_depart", "gare_arrivee"]
ROUTE_MONTH_KEYS = ["service", *ROUTE_KEYS, "month_start"]
LINEAGE_COLUMNS = ["file_id", "record_no"]
TRAIN_COUNT_COLUMNS = ["trains_planned", "trains_cancelled", "late_arrivals"]

CAUSE_PERCENTAGE_COLUMNS = [
    "pct_external",
    "pct_infrastructure",
    "pct_traffic",
    "pct_rolling_stock",
    "pct_station",
    "pct_passengers",
]

# Maps each daily weather measure to its monthly aggregate function.
MEASURE_AGGREGATIONS = {
    "temperature_2m_mean": "mean",
    "temperature_2m_max": "max",
    "temperature_2m_min": "min",
    "precipitation_sum": "sum",
    "rain_sum": "sum",
    "snowfall_sum": "sum",
    "wind_speed_10m_max": "max",
    "wind_gusts_10m_max": "max",
    "daylight_duration": "mean",
}
MEASURES = list(MEASURE_AGGREGATIONS)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_struct_type(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "regularite_liaisons": _build_struct_type(
        record_id=_LONG,
        periode=_TEXT,
        service=_TEXT,
        gare_depart=_TEXT,
        gare_arrivee=_TEXT,
        journey_min=_LONG,
        trains_planned=_LONG,
        trains_cancelled=_LONG,
        late_departures=_LONG,
        mean_departure_delay=_DOUBLE,
        late_arrivals=_LONG,
        mean_arrival_delay=_DOUBLE,
        late_over_15=_LONG,
        late_over_30=_LONG,
        late_over_60=_LONG,
        mean_delay_15_air=_DOUBLE,
        **dict.fromkeys(CAUSE_PERCENTAGE_COLUMNS, _DOUBLE),
        remarks=_TEXT,
        published_at=_TIME,
    ),
    "gares": _build_struct_type(
        src_pos=_LONG,
        nom_gare=_TEXT,
        trigramme=_TEXT,
        position_geographique=_TEXT,
        code_commune=_TEXT,
    ),
    "communes": _build_struct_type(
        src_pos=_LONG,
        typecom=_TEXT,
        com=_TEXT,
        dep=_TEXT,
        reg=_TEXT,
        libelle=_TEXT,
        comparent=_TEXT,
    ),
    "departements": _build_struct_type(
        src_pos=_LONG,
        code_departement=_TEXT,
        nom_departement=_TEXT,
        code_region=_TEXT,
        nom_region=_TEXT,
    ),
    "station_aliases": _build_struct_type(raw_label=_TEXT, catalogue_name=_TEXT),
    "foreign_labels": _build_struct_type(raw_label=_TEXT),
    "weather_packed": _build_struct_type(
        response_id=_LONG,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        time_start=_LONG,
        time_end=_LONG,
        interval_s=_LONG,
        utc_offset_s=_LONG,
        **dict.fromkeys(MEASURES, ArrayType(_DOUBLE)),
        fetched_at=_TIME,
    ),
    "weather_daily": _build_struct_type(
        reading_id=_LONG,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        obs_day=_DATE,
        **dict.fromkeys(MEASURES, _DOUBLE),
        received_at=_TIME,
    ),
    "landed_files": _build_struct_type(
        file_id=_LONG, dataset=_TEXT, file_name=_TEXT, landed_at=_TIME, body=_TEXT
    ),
}

# A column name has the same type in every flat table, so CSV column types are resolved by name.
COLUMN_TYPES = {"month_start": _DATE, "record_no": _LONG} | {
    field.name: field.dataType
    for schema in SCHEMAS.values()
    for field in schema
    if not isinstance(field.dataType, ArrayType)
}


def build_schema(*names: str, **extra_columns: str) -> StructType:
    """Build a schema from known column names, then ``extra_columns`` given as SQL type names."""
    sql_types = {
        data_type.simpleString(): data_type
        for data_type in [*COLUMN_TYPES.values(), IntegerType()]
    }
    known_columns = {name: COLUMN_TYPES[name] for name in names}
    return _build_struct_type(
        **known_columns,
        **{name: sql_types[type_name] for name, type_name in extra_columns.items()},
    )
