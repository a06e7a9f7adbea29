"""A plain-Python statement of the ingest rules, for brute-force checks.

Row by row and single-threaded: only usable on small tables, and written
independently of the Spark code so the two can be compared.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

PACIFIC = ZoneInfo("America/Los_Angeles")
REQUIRED = {
    "address", "arrest_agency", "arrest_date", "arrest_location", "date_of_birth", "eye_color", "hair_color",
    "height", "jail_id", "latest_charge_date", "name", "occupation", "orig_booking_date", "race", "sex", "weight",
}
CHARGE_KEYS = {"bail", "charge", "charge_authority", "description", "level"}
INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def normalize(d):
    out = {}
    for k, v in (d or {}).items() if isinstance(d, dict) else (d or []):
        out[k.lower().replace(" ", "_")] = v
    return out


def to_int(text):
    value = int(text) if text is not None and INT_TEXT.match(text) else None
    return value if value is not None and -(2**31) <= value < 2**31 else None


def page_time(text):
    if text is None:
        return None
    try:
        wall = dt.datetime.strptime(" ".join(text.split()), "%m/%d/%Y %I:%M %p")
    except ValueError:
        return None
    early, late = wall.replace(tzinfo=PACIFIC, fold=0), wall.replace(tzinfo=PACIFIC, fold=1)
    if early.utcoffset() != late.utcoffset():
        # Ambiguous or skipped wall clock: read it as standard time.
        offset = min(early.utcoffset(), late.utcoffset())
        return (wall - offset).replace(tzinfo=dt.timezone.utc)
    return early.astimezone(dt.timezone.utc)


def birth_date(text):
    try:
        return dt.datetime.strptime(text.strip(), "%m/%d/%Y").date()
    except (ValueError, AttributeError):
        return None


def height(text):
    """Feet and inches such as 5' 07'' in inches; other texts have no height."""
    whole = re.fullmatch(r"\s*(?P<feet>[+-]?\d+)\s*'\s*['\"]*\s*(?P<inches>[+-]?\d+)[\s'\"]*", text or "")
    return 12 * int(whole["feet"]) + int(whole["inches"]) if whole else None


def bail_text(text):
    return re.sub(r"^\$+", "", text).split(".")[0].replace(",", "")


def bail(text):
    if text is None:
        return None
    amount = bail_text(text)
    return to_int(amount) if amount else None


def valid(fields, charges) -> bool:
    f = normalize(fields)
    if not REQUIRED <= {k for k, v in f.items() if v is not None}:
        return False
    if len(f["jail_id"]) > 9 or any(len(f[k]) > 256 for k in ("name", "arrest_agency", "arrest_location", "occupation")):
        return False
    if len(f["sex"]) != 1 or len(f["race"]) != 1 or len(f["eye_color"]) != 3 or len(f["hair_color"]) != 3:
        return False
    if to_int(f["weight"]) is None:
        return False
    for c in charges or []:
        c = normalize(c)
        if not CHARGE_KEYS <= {k for k, v in c.items() if v is not None}:
            return False
        if len(c["level"]) != 1:
            return False
        amount = bail_text(c["bail"])
        if amount and to_int(amount) is None:
            return False
    return True


def typed(fields, charges):
    f = normalize(fields)
    recorded = []
    for c in charges or []:
        c = normalize(c)
        recorded.append((c.get("charge"), c.get("description"), c.get("level"), bail(c.get("bail")), c.get("charge_authority")))
    return {
        "orig_booking_date": page_time(f.get("orig_booking_date")),
        "latest_charge_date": page_time(f.get("latest_charge_date")),
        "arrest_date": page_time(f.get("arrest_date")),
        "agency": f.get("arrest_agency"),
        "location": f.get("arrest_location"),
        "name": f.get("name"),
        "dob": birth_date(f.get("date_of_birth")),
        "eye_color": f.get("eye_color"),
        "hair_color": f.get("hair_color"),
        "height": height(f.get("height")),
        "weight": to_int(f.get("weight")),
        "race": f.get("race"),
        "sex": f.get("sex"),
        "occupation": f.get("occupation"),
        "recorded": recorded,
    }


def ingest(raw_rows, stored, all_or_nothing=True):
    """Final store {jail_id: row} after applying raw entry rows.

    ``raw_rows``: dicts with page_id, entry_pos, fetched_at, fields, charges.
    ``stored``: {jail_id: row} of the current store.
    """
    unique = {(r["page_id"], r["entry_pos"]): r for r in raw_rows}
    pages = {}
    for (page_id, _pos), r in unique.items():
        pages.setdefault(page_id, []).append(r)
    applied = []
    for page_id, rows in pages.items():
        ok = [valid(r["fields"], r["charges"]) for r in rows]
        if all_or_nothing and not all(ok):
            continue
        applied.extend(r for r, good in zip(rows, ok) if good)
    applied.sort(key=lambda r: (r["fetched_at"], r["page_id"], r["entry_pos"]))
    store = dict(stored)
    for r in applied:
        jail_id = normalize(r["fields"])["jail_id"]
        store[jail_id] = typed(r["fields"], r["charges"])
    return store
