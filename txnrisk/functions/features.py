"""Per-row model features as Spark column expressions.

All expressions are built-in functions, so they run inside whole-stage
codegen with no Python on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DAYS_PER_YEAR = 365.25
NIGHT_START_HOUR = 22   # hours 22, 23 and 0..4 count as night
NIGHT_END_HOUR = 4


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_amount(amt="amt") -> Column:
    """ln(1 + amt); 0 for a zero amount."""
    return F.log1p(_c(amt))


def log_city_population(pop="city_pop") -> Column:
    return F.log1p(_c(pop).cast("double"))


def hour_of_day(ts="trans_date_trans_time") -> Column:
    """Hour as written on the wall clock; a zone-less timestamp is never shifted."""
    return F.hour(_c(ts)).cast("int")


def is_night(ts="trans_date_trans_time") -> Column:
    h = hour_of_day(ts)
    return ((h >= NIGHT_START_HOUR) | (h <= NIGHT_END_HOUR)).cast("int")


def day_of_week(ts="trans_date_trans_time") -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(_c(ts)).cast("int")


def haversine_km(lat1="lat", lon1="long", lat2="merch_lat", lon2="merch_long") -> Column:
    """Great-circle distance in km; null when any coordinate is null.

    The haversine term is capped at 1 so rounding can never push asin out of
    its domain; the cap keeps nulls null.
    """
    la1, lo1, la2, lo2 = (F.radians(_c(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def planar_distance_deg(lat1="lat", lon1="long", lat2="merch_lat", lon2="merch_long") -> Column:
    """Straight-line distance in degrees, with no wrap at the date line."""
    return F.sqrt(F.pow(_c(lat1) - _c(lat2), 2) + F.pow(_c(lon1) - _c(lon2), 2))


def age_years(ts="trans_date_trans_time", dob="dob") -> Column:
    """Whole days from birth to the payment's calendar date, over 365.25; fractional."""
    return F.datediff(F.to_date(_c(ts)), _c(dob)).cast("double") / F.lit(DAYS_PER_YEAR)


def numeric_feature_columns(ts="trans_date_trans_time") -> dict:
    """The seven numeric model features, in model order."""
    return {
        "log_amt": log_amount(),
        "hour": hour_of_day(ts),
        "is_night": is_night(ts),
        "day_of_week": day_of_week(ts),
        "dist_km": haversine_km(),
        "age": age_years(ts),
        "log_city_pop": log_city_population(),
    }


def sigmoid(z: Column) -> Column:
    """Logistic function, stable for large |z|."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(
        F.exp(z) / (F.lit(1.0) + F.exp(z))
    )
