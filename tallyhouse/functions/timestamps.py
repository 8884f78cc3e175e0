"""Reading the source's timestamp text as UTC instants.

The source writes instants either with ``Z`` or a numeric offset, or as bare
Europe/Amsterdam wall-clock time, with 0 to 7 fraction digits. Digits beyond the
sixth are cut (never rounded). A bare wall time is resolved with the zone's rules:
in the repeated autumn hour the summer offset applies, in the skipped spring hour
the winter one. Both cases are one native cast, so the whole conversion stays in
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import ZONE

# An offset only follows a time: the end of a bare date looks like one.
_OFFSET = r":[0-9.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_BARE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def source_instant(text: Column | str, zone: str = ZONE) -> Column:
    """UTC instant of a source timestamp text; NULL or empty text gives NULL.

    Text that is not a timestamp fails the job (ANSI cast) rather than landing NULL.
    """
    raw = F.col(text) if isinstance(text, str) else text
    cut = F.regexp_replace(F.trim(raw), r"(\.[0-9]{6})[0-9]+", "$1")
    cut = F.when(cut.rlike(_BARE_DATE), F.concat(cut, F.lit("T00:00:00"))).otherwise(cut)
    with_zone = F.when(cut.rlike(_OFFSET), cut).otherwise(F.concat(cut, F.lit(zone)))
    # An explicit type, not the name "timestamp": a session whose default timestamp
    # type is zone-less must still get UTC instants here.
    instant = T.TimestampType()
    return F.when(F.nullif(F.trim(raw), F.lit("")).isNull(), F.lit(None).cast(instant)).otherwise(
        with_zone.cast(instant)
    )
