"""Column names, published CSV headers and message schemas for the arrivals data."""

# Canonical column name -> accepted CSV headers, with the most common one first.
ARRIVAL_HEADERS = {
    "anio": ("Año",),
    "mes": ("Mes",),
    "nacionalidad": ("Nacionalidad",),
    "codigo_iso": ("Codigo Iso 3166", "Código Iso 3166", "Codigo_Iso"),
    "femenino": ("Femenino",),
    "masculino": ("Masculino",),
    "indefinido": ("Indefinido",),
    "total": ("Total",),
    "latitud_longitud": ("Latitud - Longitud",),
}
ARRIVAL_FIELDS = tuple(ARRIVAL_HEADERS)
OPTIONAL_FIELDS = ("indefinido", "latitud_longitud")
COUNT_FIELDS = ("femenino", "masculino", "total")
COORDINATE_FIELDS = ("latitud", "longitud")

# Canonical column name -> JSON message key.
JSON_KEYS = {
    "anio": "Año",
    "mes": "Mes",
    "nacionalidad": "Nacionalidad",
    "codigo_iso": "Codigo Iso 3166",
    "femenino": "Femenino",
    "masculino": "Masculino",
    "total": "Total",
    "latitud": "Latitud",
    "longitud": "Longitud",
}

# Field order in a comma-delimited message.
DELIMITED_FIELDS = (
    "anio",
    "mes",
    "nacionalidad",
    "codigo_iso",
    "femenino",
    "masculino",
    "total",
)

MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Years outside this range are data entry errors. The range also caps a monthly series at 2,412
# rows, so a window over one nationality's months can safely run in a single task.
FIRST_YEAR, LAST_YEAR = 1900, 2100

# Common schema for all topics, regardless of transport.
MESSAGE_SCHEMA = "shard_id bigint, msg_offset bigint, sent_at timestamp, payload binary"
MESSAGE_ID = ("shard_id", "msg_offset")

ARRIVALS_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} string" for name in ARRIVAL_FIELDS
)

# Default visitor count thresholds for high-volume records, and for outliers or major nationalities.
HIGH_TOTAL = 5_000
OUTLIER_TOTAL = 50_000
