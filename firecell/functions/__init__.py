"""Column expressions: the fire-weather score, grid keys, reading times, JSON and codecs."""

from firecell.functions.ffwi import ffwi, register_ffwi, is_finite, FFWI_SQL_FUNCTION
from firecell.functions.region import region_key
from firecell.functions.timestamps import reading_instant, utc_date, date_part_columns

__all__ = ["ffwi", "register_ffwi", "is_finite", "FFWI_SQL_FUNCTION", "region_key",
           "reading_instant", "utc_date", "date_part_columns"]
