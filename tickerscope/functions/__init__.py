"""Column functions: text-to-number reading, payload tails and UTC time text."""

from tickerscope.functions.numbers import read_decimal, strip_ws
from tickerscope.functions.timefmt import id_time, utc_date_text, utc_text

__all__ = ["read_decimal", "strip_ws", "id_time", "utc_date_text", "utc_text"]
