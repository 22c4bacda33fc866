"""Normalization of numeric and timestamp strings in recognizable but non-canonical formats."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim

# (pattern, replacement) pairs for each type, applied in order.
_REPAIR_PATTERNS = {
    "bigint": [(r"\.0+\z", "")],
    # A comma before exactly three digits may be a thousands separator, so it is left unchanged.
    "double": [(r",(?![0-9]{3}\z)", ".")],
    "timestamp": [
        (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2"),
        (r"\A(.{10})T", "$1 "),
        (r"\A(.{16})\z", "$1:00"),
    ],
}


def repair_value(text: Column, data_type: str) -> Column:
    """Normalize a string to the canonical format of ``data_type`` where possible.

    Trims padding, converts ``7.0`` to the integer 7, replaces a decimal comma with a point, reads
    slash-separated dates as month-first, and defaults missing seconds to zero. Values are never
    dropped or imputed, so ``N/A`` and dates without a time remain unparsable. Other types are
    returned unchanged.
    """
    if data_type not in _REPAIR_PATTERNS:
        return text
    repaired = trim(text)
    for pattern, replacement in _REPAIR_PATTERNS[data_type]:
        repaired = regexp_replace(repaired, pattern, replacement)
    return repaired
