"""Row-at-a-time Python statements of the record rules, used only to check the
Spark implementation on small tables.  Deliberately naive: one record at a time
with the standard library."""

from __future__ import annotations

import base64
import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ("timestamp", "latitude", "longitude", "temperature", "humidity", "windSpeed")
BOUNDS = {"temperature": (-80.0, 80.0), "humidity": (0.0, 100.0), "windSpeed": (0.0, 50.0)}
_DT = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", re.ASCII)
_SPACE = " \t\n\r\x0b\x0c"


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def load_object(text):
    """The JSON object in ``text``, or None when it is not exactly one object."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def parse(text):
    """(fields dict, malformed) following the reading parse rule."""
    obj = load_object(text)
    empty = {f: None for f in FIELDS}
    if obj is None:
        return empty, True
    out = {}
    ts = obj.get("timestamp")
    if ts is not None and not isinstance(ts, str):
        return empty, True
    out["timestamp"] = ts
    for f in FIELDS[1:]:
        x = obj.get(f)
        if x is None:
            out[f] = None
        elif is_number(x):
            out[f] = float(x)
        else:
            return empty, True
    return out, False


def instant(text):
    """UTC datetime named by a reading-time text, or None."""
    if text is None:
        return None
    s = text.strip(_SPACE)
    m = _DT.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(g) for g in m.groups()[:6])
    frac = m.group(7)
    micro = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    try:
        dt = datetime(y, mo, d, h, mi, se, micro)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        dt = dt - sign * timedelta(hours=hh, minutes=mm)
    return dt.replace(tzinfo=timezone.utc)


def reason(fields, malformed, bounds=BOUNDS):
    if malformed:
        return "malformed"
    if any(fields[m] is None for m in BOUNDS):
        return "missing_measurement"
    for m, (lo, hi) in bounds.items():
        x = fields[m]
        if math.isnan(x) or not (lo <= x <= hi):
            return "out_of_range"
    if instant(fields["timestamp"]) is None:
        return "bad_timestamp"
    return None


def _finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def ffwi(t, h, w):
    if h is None or w is None:
        return None
    if not _finite(h) or not _finite(w):
        return None
    if h >= 100:
        return 0.0
    if t is None or not _finite(t):
        return None
    d = 100 - h
    if d + t == 0:
        return None
    f = max(1 - (2 * d / (d + t)), 0)
    v = ((1 + w) / 0.3002) * math.sqrt(f)
    return max(0.0, min(v, 100.0))


def coordinate_text(x):
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    q = Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    s = format(q, "f")
    return "0.0" if s == "-0.0" else s


def region(lat, lon):
    if lat is None or lon is None:
        return None
    return coordinate_text(lat) + "_" + coordinate_text(lon)


def lower_median(values):
    s = sorted(values)
    return s[(len(s) + 1) // 2 - 1]


def median_ok(values, got) -> bool:
    """``got`` is an element whose rank is within n/5000 + 1 of the lower median."""
    s = sorted(values)
    n = len(s)
    k = (n + 1) // 2 - 1
    ranks = [i for i, v in enumerate(s) if v == got]
    return bool(ranks) and min(abs(i - k) for i in ranks) <= n / 5000 + 1


def unwrap(line):
    """(envelope_ok, partition_key, data) of a collector line."""
    obj = load_object(line)
    if obj is None:
        return False, None, None
    pk = obj.get("PartitionKey")
    key = pk if isinstance(pk, str) else (str(pk) if isinstance(pk, int) and not isinstance(pk, bool) else None)
    data = obj.get("Data")
    if isinstance(data, str):
        return True, key, data
    return False, key, None


def decode(data):
    """(status, object or None) of a base64 JSON transform record."""
    clean = re.sub(r"[^A-Za-z0-9+/=]", "", data or "")
    if not re.fullmatch(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", clean):
        return "bad_base64", None
    raw = base64.b64decode(clean)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    obj = load_object(text)
    if obj is None:
        return "bad_json", None
    return "ok", obj


def percent_decode(key):
    if key is None:
        return None
    out = bytearray()
    i = 0
    b = key.encode("utf-8")
    while i < len(b):
        if b[i:i + 1] == b"%" and re.fullmatch(rb"[0-9A-Fa-f]{2}", b[i + 1:i + 3] or b""):
            out.append(int(b[i + 1:i + 3], 16))
            i += 3
        else:
            out.append(b[i])
            i += 1
    return out.decode("utf-8", errors="replace")


def path_partition(key):
    m = re.search(r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})", key or "")
    if not m:
        return None, None, None, 400
    return int(m.group(1)), int(m.group(2)), int(m.group(3)), 200
