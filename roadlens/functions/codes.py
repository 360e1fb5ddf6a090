"""Numeric codes the traffic-type model uses, shared by training and scoring.

Codes compare the exact text (case-sensitive, no trimming). Training and the
scorers use these same expressions, so the features can never drift apart,
and no code depends on the data (unlike a fitted string indexer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic type -> label. Anything else is -1.
TRAFFIC_LABELS = {
    "Accident": 0,
    "Broken-Vehicle": 1,
    "Congestion": 2,
    "Construction": 3,
    "Event": 4,
    "Lane-Blocked": 5,
    "Flow-Incident": 6,
}
UNKNOWN_LABEL = -1

# Weather type -> code. Anything else (Precipitation, Other, NULL) is 6.
WEATHER_CODES = {
    "Severe-Cold": 0,
    "Fog": 1,
    "Hail": 2,
    "Rain": 3,
    "Snow": 4,
    "Storm": 5,
}
OTHER_WEATHER = 6

# Severity word -> code. Anything else, digits and NULL included, is 0.
SEVERITY_CODES = {
    "Light": 1,
    "Short": 1,
    "Fast": 1,
    "Moderate": 2,
    "Heavy": 3,
    "Severe": 4,
    "Slow": 4,
    "Long": 4,
}
UNKNOWN_SEVERITY = 0

UNKNOWN_TYPE_NAME = "Unknown"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict, key: Column, default) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def traffic_label(type_col="type") -> Column:
    """Traffic label of an event type; -1 for anything unknown."""
    return _lookup(TRAFFIC_LABELS, _as_col(type_col), UNKNOWN_LABEL).cast("int")


def weather_type_code(type_col="type") -> Column:
    """Weather type code; 6 for anything else."""
    return _lookup(WEATHER_CODES, _as_col(type_col), OTHER_WEATHER).cast("int")


def severity_code(severity_col="severity") -> Column:
    """Severity code; 0 for anything else."""
    return _lookup(SEVERITY_CODES, _as_col(severity_col), UNKNOWN_SEVERITY).cast("int")


def label_name(label_col="prediction") -> Column:
    """Traffic type name of a label, ``Unknown`` for codes outside 0..6."""
    names = {v: k for k, v in TRAFFIC_LABELS.items()}
    return _lookup(names, _as_col(label_col).cast("int"), UNKNOWN_TYPE_NAME)
