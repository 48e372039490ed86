"""Derived weather expressions: discomfort index, rain intensity and plain-language condition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discomfort(temp: Column, humidity: Column) -> Column:
    """Thermal discomfort index ``T - (0.55 - 0.0055 RH) (T - 14.5)`` as a double; NULL propagates."""
    t = temp.cast("double")
    rh = humidity.cast("double")
    return t - (F.lit(0.55) - F.lit(0.0055) * rh) * (t - F.lit(14.5))


# Right-closed rain bins in mm with their intensity labels, lightest first.
INTENSITY_BINS = [(0.1, "Sem chuva"), (2.5, "Fraca"), (10, "Moderada"), (50, "Forte")]
INTENSITY_TOP = "Muito forte"


def rain_intensity(precip: Column) -> Column:
    """Intensity class of hourly rain: bins (0, 0.1], (0.1, 2.5], (2.5, 10], (10, 50], above 50.
    Zero, negative and NULL rain give NULL."""
    expr = F.when(precip > F.lit(INTENSITY_BINS[-1][0]), F.lit(INTENSITY_TOP))
    for upper, label in reversed(INTENSITY_BINS):
        expr = F.when((precip > 0) & (precip <= F.lit(upper)), F.lit(label)).otherwise(expr)
    return expr


def weather_condition(precip: Column, temp: Column) -> Column:
    """First matching rule wins; NULL values act as 0."""
    rain = F.coalesce(precip, F.lit(0))
    t = F.coalesce(temp, F.lit(0))
    return (F.when(rain > 10, "Chuva forte")
            .when(rain > 2, "Chuva fraca")
            .when(t > 30, "Muito quente")
            .when(t < 15, "Muito frio")
            .when(t > 25, "Quente")
            .when(t < 20, "Fresco")
            .otherwise("Tempo agradável"))


def weather_icon(precip: Column, temp: Column) -> Column:
    """The coarser icon class: the first four condition rules, else a fair-weather icon."""
    rain = F.coalesce(precip, F.lit(0))
    t = F.coalesce(temp, F.lit(0))
    return (F.when(rain > 10, "heavy-rain").when(rain > 2, "rain").when(t > 30, "hot")
            .when(t < 15, "cold").otherwise("fair"))


def finite_or_zero(c: Column) -> Column:
    """Double value with NULL, NaN and infinities replaced by 0."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)
