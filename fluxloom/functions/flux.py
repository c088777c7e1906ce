"""Validation, flare classification and log scaling of flux values (W/m²)."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNELS = ("long", "short")

# Flare classes from weakest to strongest, and the minimum flux for each class above A.
FLARE_CLASSES = ("A", "B", "C", "M", "X")
CLASS_THRESHOLDS = {"B": 1e-7, "C": 1e-6, "M": 1e-5, "X": 1e-4}

# Flux is clamped to this floor before taking the log, since instruments also report zero and negative values.
FLUX_FLOOR = 1e-12
LOG_FLOOR = -12.0


def finite_or_null(flux: Column) -> Column:
    """Replace NaN and infinite flux values with null.

    Spark sorts NaN above every number and propagates it through averages, so this is applied to every source.
    The other expressions in this module assume their input has been cleaned this way.
    """
    return F.when(F.abs(flux) <= sys.float_info.max, flux)


def flare_class(flux: Column) -> Column:
    """Return the flare class of a finite flux. Thresholds are inclusive lower bounds, and null maps to class A."""
    (strongest_class, threshold), *weaker_classes = reversed(CLASS_THRESHOLDS.items())
    case_expr = F.when(flux >= threshold, strongest_class)
    for class_name, threshold in weaker_classes:
        case_expr = case_expr.when(flux >= threshold, class_name)
    return case_expr.otherwise(FLARE_CLASSES[0])


def class_index(class_name: Column) -> Column:
    """Return the index of a flare class, from 0 for A to 4 for X."""
    return (F.array_position(F.lit(list(FLARE_CLASSES)), class_name) - 1).cast("int")


def is_same_class(left: Column, right: Column) -> Column:
    """Return whether two flux values are in the same flare class."""
    return flare_class(left) == flare_class(right)


def log_flux(flux: Column) -> Column:
    """Return log10 of the flux clamped to `FLUX_FLOOR`. Preserves nulls, which `greatest` would not."""
    return F.when(flux < FLUX_FLOOR, LOG_FLOOR).otherwise(F.log10(flux))


def flux_from_log(log_value: Column) -> Column:
    """Convert a log10 value back to flux."""
    return F.pow(10.0, log_value)


def log_error(predicted: Column, actual: Column) -> Column:
    """Return the signed error (predicted minus actual) in orders of magnitude."""
    return log_flux(predicted) - log_flux(actual)
