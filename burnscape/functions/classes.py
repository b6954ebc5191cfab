"""Derived classes of the observation tables as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel-model code groups (Scott and Burgan fuel models), ranges inclusive,
# checked in this order; anything else, null included, is "Other".
FUEL_MODEL_GROUPS = [
    ("Non-Burnable", [91, 92, 93, 98, 99]),
    ("Grass", (101, 109)),
    ("Grass-Shrub", (121, 124)),
    ("Shrub", (141, 149)),
    ("Timber-Understory", (161, 165)),
    ("Timber Litter", (181, 189)),
    ("Slash-Blowdown", (201, 204)),
]
OTHER_FUEL = "Other"

# Burn-severity classes on RdNBR, first match wins (upper bounds inclusive).
SEVERITY_CLASSES = [
    ("Increased_Vegetation", -100.0),
    ("Low_Severity", 100.0),
    ("Moderate_Severity", 270.0),
]
TOP_SEVERITY_CLASS = "High Severity"
SEVERITY_CLASS_ORDER = ["Increased_Vegetation", "Low_Severity", "Moderate_Severity", "High Severity"]

# A cell or pixel counts as severe (the risk model's positive class) above this RdNBR.
SEVERE_THRESHOLD = 100.0


def fuel_model_group(code: Column | str) -> Column:
    """Eight named fuel types from a fuel-model code; never null."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for label, rule in FUEL_MODEL_GROUPS:
        cond = c.isin(*rule) if isinstance(rule, list) else c.between(rule[0], rule[1])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_FUEL))


def severity_class(severity: Column | str) -> Column:
    """Four severity classes; a null severity gives a null class."""
    s = F.col(severity) if isinstance(severity, str) else severity
    expr = F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
    for label, upper in SEVERITY_CLASSES:
        expr = expr.when(s <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(TOP_SEVERITY_CLASS))


def severity_binary(severity: Column | str) -> Column:
    """1 when severity is above the severe threshold, else 0 (null stays null)."""
    s = F.col(severity) if isinstance(severity, str) else severity
    return F.when(s > F.lit(SEVERE_THRESHOLD), F.lit(1)).when(s.isNotNull(), F.lit(0))
