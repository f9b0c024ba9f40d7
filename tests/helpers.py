import datetime as dt
import math


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 9) + 0.0)
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(norm(x) for x in v))
    return (7, str(v))


def rows(collected):
    return sorted(tuple(norm(x) for x in r) for r in collected)


def d(text):
    return dt.date.fromisoformat(text) if text else None
