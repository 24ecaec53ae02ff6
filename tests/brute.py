"""Plain-Python versions of the per-record rules, for row-by-row checks."""

import datetime as dt
import json
import math
import re

STOP = {"the", "a", "an", "and", "or", "in", "on", "to", "for", "of", "with", "is", "are",
        "was", "were", "be", "we", "our", "this", "that", "these"}
AS_OF = dt.datetime(2026, 1, 1)


def strip(s):
    return s.strip() if s is not None else None


def clean(s):
    return None if s is None else s.replace("\n", " ").strip()


def json_string_array(s):
    if s is None or not s.lstrip().startswith("["):
        return None
    try:
        v = json.loads(s)
    except ValueError:
        return None
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return v
    return None


def split_authors(s):
    if s is None:
        return None
    arr = json_string_array(s)
    if arr is not None:
        return arr
    return [p.strip() for p in s.replace(" and ", ", ").split(",") if p.strip()]


def tokens(title, abstract):
    text = f"{title} {title} {abstract}".lower()
    return [w for w in re.findall(r"[^\W]+", text) if len(w) >= 2 and w not in STOP]


def top_keywords(toks, k=5):
    counts = {}
    for w in toks:
        counts[w] = counts.get(w, 0) + 1
    return [w for w, _ in sorted(counts.items(), key=lambda x: -x[1])[:k]]


def institutions(parsed):
    if parsed is None:
        return None
    out = []
    for a in parsed:
        if a is not None and len(a) > 2 and a[2]:
            x = a[2].strip()
            if x and x not in out:
                out.append(x)
    return out


_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?\Z")
_MAIL = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                   r"(\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT\Z")
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def parse_date_or_none(s):
    if not s:
        return None
    m = _ISO.match(s)
    if m:
        y, mo, d, h, mi, sec, frac, off = m.groups()
        try:
            t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                            round(float(frac) * 1e6) if frac else 0)
        except ValueError:
            return None
        if off and off != "Z":
            sign = -1 if off[0] == "-" else 1
            t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
        return t
    m = _MAIL.match(s)
    if m:
        _, d, mon, y, h, mi, sec = m.groups()
        try:
            return dt.datetime(int(y), _MONTHS.index(mon) + 1, int(d), int(h), int(mi), int(sec))
        except ValueError:
            return None
    if re.fullmatch(r"\d{4}", s) and s != "0000":
        return dt.datetime(int(s), 1, 1)
    return None


def parse_date(s):
    return parse_date_or_none(s) or AS_OF


def days_since(t):
    return math.floor((AS_OF - t).total_seconds() / 86400)


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def strict_json(line):
    """(ok, value) under strict JSON: no NaN, duplicate keys or control bytes."""
    try:
        return True, json.loads(line, object_pairs_hook=_no_dupes, parse_constant=_no_constant,
                                strict=True)
    except (ValueError, RecursionError):
        return False, None


def malformed_reason(line):
    ok, v = strict_json(line)
    if not ok:
        return "not_json"
    if not isinstance(v, dict):
        return "not_object"
    for key in ("title", "abstract", "categories"):
        if key in v and not isinstance(v[key], str):
            return f"null_{key}"
    return None
