"""Sample recovery stated in SPT remarks, such as "Sample recovery: 300 mm (67%)".

The first match wins, in any letter case. A stated percentage must be a whole
number; without one the percentage is the recovered length over the 450 mm
sampler drive, rounded half up. Values over 100 are kept as stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoledger.functions.text import clean_text

# "sample", white space, "recovery:", a length in mm, then an optional "(P%)".
RECOVERY_PATTERN = (
    r"(?i)sample[\s\p{Z}\x{FEFF}]+recovery:[\s\p{Z}\x{FEFF}]*(\d+(?:\.\d+)?)"
    r"[\s\p{Z}\x{FEFF}]*mm(?:[\s\p{Z}\x{FEFF}]*\((\d+)%\))?"
)

# Length of the SPT sampler drive in millimetres.
SAMPLER_DRIVE_MM = 450


def recovery_mm(remarks: Column) -> Column:
    """Recovered length in millimetres, or null without a match."""
    text = clean_text(remarks)
    return F.nullif(F.regexp_extract(text, RECOVERY_PATTERN, 1), F.lit("")).cast("double")


def recovery_pct(remarks: Column) -> Column:
    """Stated whole percentage, else length / 450 * 100 rounded half up."""
    text = clean_text(remarks)
    stated = F.nullif(F.regexp_extract(text, RECOVERY_PATTERN, 2), F.lit("")).try_cast("int")
    computed = F.floor(recovery_mm(remarks) / SAMPLER_DRIVE_MM * 100 + 0.5).try_cast("int")
    return F.coalesce(stated, computed)
