"""Readable labels and the BMI band used by the dashboards.

Each ELSE branch also catches NULL and unknown codes, so an empty record
reads as men, well above normal, no and obese class 2.  ``strict=True`` gives
NULL for those instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: BMI bands (Asia-Pacific cut-offs), first match wins; anything else,
#: NULL and NaN included, is the last band.  The digit prefix makes the
#: labels sort: underweight, normal, pre-obese, obese class 1, obese class 2.
BMI_BANDS = [
    (18.5, "1.gầy"),
    (23.0, "2.bình thường"),
    (25.0, "3.tiền béo phì"),
    (30.0, "4.béo phì loại 1"),
]
BMI_TOP_BAND = "5.béo phì loại 2"

#: Gender code 1 and the label for every other code.
GENDER_LABELS = ("women", "men")
#: Cholesterol and glucose levels 1 and 2, and the label for every other code.
LEVEL_LABELS = ("normal", "above normal", "well above normal")
#: Flag 1 and every other value.
FLAG_LABELS = ("yes", "no")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_label(code: Column | str, strict: bool = False) -> Column:
    """1 is 'women', anything else 'men'."""
    code = _col(code)
    other = F.when(code.isNotNull(), GENDER_LABELS[1]) if strict else F.lit(GENDER_LABELS[1])
    return F.when(code == 1, GENDER_LABELS[0]).otherwise(other)


def level_label(code: Column | str, strict: bool = False) -> Column:
    """1 'normal', 2 'above normal', anything else 'well above normal'."""
    code = _col(code)
    other = F.when(code.isNotNull(), LEVEL_LABELS[2]) if strict else F.lit(LEVEL_LABELS[2])
    return (F.when(code == 1, LEVEL_LABELS[0])
            .when(code == 2, LEVEL_LABELS[1])
            .otherwise(other))


def flag_label(code: Column | str, strict: bool = False) -> Column:
    """1 is 'yes', anything else 'no'."""
    code = _col(code)
    other = F.when(code.isNotNull(), FLAG_LABELS[1]) if strict else F.lit(FLAG_LABELS[1])
    return F.when(code == 1, FLAG_LABELS[0]).otherwise(other)


def bmi(weight: Column | str, height: Column | str) -> Column:
    """Weight (kg) over the square of height (cm) / 100, in double precision.

    The stored 32-bit weight is widened, never rounded; a zero height gives NULL.
    """
    h = _col(height).cast("double") / F.lit(100.0)
    return F.try_divide(_col(weight).cast("double"), F.pow(h, F.lit(2.0)))


def bmi_band(value: Column | str) -> Column:
    """Band label of a BMI value, first bound that the value is below."""
    value = _col(value)
    expr = None
    for bound, label in BMI_BANDS:
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(BMI_TOP_BAND)
