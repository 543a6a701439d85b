"""Column functions: field access, lenient casts, ages, labels and BMI."""

from .labels import (BMI_BANDS, BMI_TOP_BAND, bmi, bmi_band, flag_label, gender_label,
                     level_label)
from .parsing import (age_years, decode_utf8, field, field_count, first_field, split_fields,
                      to_exam_date, to_exam_time, to_float, to_int, trim_ascii)

__all__ = ["BMI_BANDS", "BMI_TOP_BAND", "age_years", "bmi", "bmi_band", "decode_utf8", "field",
           "field_count", "first_field", "flag_label", "gender_label", "level_label",
           "split_fields", "to_exam_date", "to_exam_time", "to_float", "to_int", "trim_ascii"]
