"""Unit conversions.

The history stores Kelvin and metres per second (the service's ``standard``
units).  Runs may request ``metric`` (Celsius, m/s) or ``imperial``
(Fahrenheit, miles per hour); :func:`to_kelvin` and :func:`to_metres_per_second`
bring such values back to stored units before a merge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 0 degrees Celsius in Kelvin.
KELVIN_OFFSET = 273.15
#: Metres per second in one mile per hour.
MPH_IN_MS = 0.44704
#: Kilometres per hour in one metre per second.
MS_IN_KMH = 3.6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(c: Column | str) -> Column:
    """Kelvin to degrees Celsius; NULL stays NULL and NaN stays NaN."""
    return _col(c) - F.lit(KELVIN_OFFSET)


def ms_to_kmh(c: Column | str) -> Column:
    """Metres per second to kilometres per hour."""
    return _col(c) * F.lit(MS_IN_KMH)


def to_kelvin(value: Column | str, units: Column | str) -> Column:
    """A temperature given in the run's ``units`` as Kelvin.

    ``metric`` adds 273.15, ``imperial`` maps Fahrenheit through
    ``(F - 32) * 5 / 9 + 273.15``; ``standard`` passes unchanged.  Unknown units stop
    the job, since a value stored unconverted could not be told from a right one.
    """
    v, u = _col(value), _col(units)
    return (
        F.when(u == "metric", v + F.lit(KELVIN_OFFSET))
        .when(u == "imperial", (v - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0) + F.lit(KELVIN_OFFSET))
        .when(u == "standard", v)
        .otherwise(F.raise_error(F.lit("a response belongs to a run whose units are unknown")).cast("double"))
    )


def to_metres_per_second(value: Column | str, units: Column | str) -> Column:
    """A wind speed given in the run's ``units`` as metres per second."""
    v, u = _col(value), _col(units)
    return F.when(u == "imperial", v * F.lit(MPH_IN_MS)).otherwise(v)
