"""Column expressions shared by the operators: numbers, dates and tokens."""

from pluvia.functions.dates import (
    DEFAULT_YEAR_RANGE,
    date_argument,
    month_day_key,
    parse_dmy,
    parse_ymd,
    year_argument,
)
from pluvia.functions.evaluation import evaluate_once
from pluvia.functions.numbers import (
    double_text,
    exact_mean,
    finite_or_null,
    fixed_text,
    is_blank,
    mean_input,
    parse_decimal,
    parse_finite_decimal,
    rounded_mean,
    trim_ws,
)
from pluvia.functions.text import TOKEN_PATTERN, tokens

__all__ = [
    "DEFAULT_YEAR_RANGE",
    "TOKEN_PATTERN",
    "date_argument",
    "double_text",
    "evaluate_once",
    "exact_mean",
    "finite_or_null",
    "fixed_text",
    "is_blank",
    "mean_input",
    "month_day_key",
    "parse_decimal",
    "parse_dmy",
    "parse_finite_decimal",
    "parse_ymd",
    "rounded_mean",
    "tokens",
    "trim_ws",
    "year_argument",
]

