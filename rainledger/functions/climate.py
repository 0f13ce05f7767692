"""Labels and indices derived from weather readings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, lit, nanvl, rint, try_divide

from rainledger.functions.labels import first_match, label_by_key, label_by_range

# Portuguese descriptions of the WMO weather codes.
WMO_DESCRIPTIONS = {
    0: "Céu limpo",
    1: "Predominantemente limpo",
    2: "Parcialmente nublado",
    3: "Nublado",
    45: "Nevoeiro",
    48: "Nevoeiro com geada",
    51: "Garoa leve",
    53: "Garoa moderada",
    55: "Garoa intensa",
    61: "Chuva fraca",
    63: "Chuva moderada",
    65: "Chuva forte",
    71: "Neve fraca",
    80: "Pancadas de chuva",
    81: "Pancadas moderadas",
    82: "Pancadas violentas",
    95: "Tempestade",
    99: "Tempestade com granizo",
}
UNKNOWN_DESCRIPTION = "Desconhecido"

# Weather category thresholds: daily rainfall in mm and mean temperature in °C.
HEAVY_RAIN_MM = 10
RAINY_MM = 1
EXTREME_HEAT_C = 30
HOT_C = 24
COLD_C = 15
MILD = "Agradável"

# Mean temperature bands as [low, high) in °C. Readings outside them are implausible.
TEMPERATURE_BANDS = {
    "Muito frio": (-10, 10),
    "Frio": (10, 18),
    "Agradável": (18, 24),
    "Quente": (24, 30),
    "Muito quente": (30, 50),
}

# Defaults that the heat index uses for missing readings.
DEFAULT_TEMPERATURE_C = 25.0
DEFAULT_HUMIDITY_PCT = 60.0


def weather_description(wmo_code: Column) -> Column:
    return label_by_key(wmo_code, WMO_DESCRIPTIONS, UNKNOWN_DESCRIPTION)


def weather_category(rain_mm: Column, temp_mean_c: Column) -> Column:
    """Classify a day by rainfall first, then temperature. Days without readings default to mild."""
    return first_match(
        {
            "Chuva intensa": rain_mm >= HEAVY_RAIN_MM,
            "Chuva leve": rain_mm >= RAINY_MM,
            "Calor extremo": temp_mean_c >= EXTREME_HEAT_C,
            "Quente": temp_mean_c >= HOT_C,
            "Frio": temp_mean_c <= COLD_C,
        },
        MILD,
    )


def temperature_band(temp_mean_c: Column) -> Column:
    return label_by_range(temp_mean_c, TEMPERATURE_BANDS)


def is_rainy(rain_mm: Column, threshold_mm: float = RAINY_MM) -> Column:
    """Return whether rainfall is at least ``threshold_mm``; false for null."""
    return (rain_mm >= threshold_mm).eqNullSafe(True)


def heat_index(temp_c: Column, humidity_pct: Column | None = None) -> Column:
    """Compute Steadman's apparent temperature in still air, in °C. Never null or NaN."""
    air_temp_c = coalesce(temp_c, lit(DEFAULT_TEMPERATURE_C))
    humidity = lit(DEFAULT_HUMIDITY_PCT)
    if humidity_pct is not None:
        humidity = coalesce(humidity_pct, humidity)
    vapour_hpa = humidity / 100 * _saturation_pressure_hpa(air_temp_c)
    return nanvl(air_temp_c + 0.33 * vapour_hpa - 4, air_temp_c)


def _saturation_pressure_hpa(temp_c: Column) -> Column:
    """Compute saturation vapour pressure with the Magnus formula, using 0 at its singularity."""
    return coalesce(6.105 * exp(try_divide(17.27 * temp_c, 237.7 + temp_c)), lit(0.0))


def wind_kmh(metres_per_second: Column) -> Column:
    """Convert m/s to km/h, rounded half to even to one decimal place.

    Scaling directly to tenths keeps rounding ties exact, which multiplying by 3.6 would not.
    """
    return rint(metres_per_second * 36) / 10
