"""Column expressions. Every function takes and returns ``pyspark.sql.Column`` and stays JVM-side."""

from panelforge.functions.missing import null_when, sentinel_to_null, sentinel_to_null_expr
from panelforge.functions.measures import natural_log, ratio, round_half_even_r, rounded_share
from panelforge.functions.recode import (
    bin_right_closed,
    censor_year,
    code_indicator,
    post_event_flag,
    spell_length,
)
from panelforge.functions.levels import label_codes, level_position, order_levels, with_levels

__all__ = [
    "bin_right_closed", "censor_year", "code_indicator", "label_codes", "level_position",
    "natural_log", "null_when", "order_levels", "post_event_flag", "ratio", "round_half_even_r",
    "rounded_share", "sentinel_to_null", "sentinel_to_null_expr", "spell_length", "with_levels",
]
