"""Column builders shared by the operators: units, dates, text keys and recoding."""

from harborline.functions.dates import arrival_month, month_index, previous_month, strict_date, year_month
from harborline.functions.text import contains_word, hs_chapter, match_key, name_key, trimmed_or_null, words
from harborline.functions.units import kilograms, kilograms_label, to_kilograms

__all__ = [
    "arrival_month", "month_index", "previous_month", "strict_date", "year_month",
    "contains_word", "hs_chapter", "match_key", "name_key", "trimmed_or_null", "words",
    "kilograms", "kilograms_label", "to_kilograms",
]
