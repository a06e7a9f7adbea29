"""Renders result pages in the landed layout from Python entries.

Everything rendered here is made up for the tests: names, places and
charges are invented.
"""

from __future__ import annotations

import html

BOOKING_LABELS = ("Jail Id", "Orig Booking Date", "Latest Charge Date", "Arrest Date", "Arrest Agency", "Arrest Location")
PERSON_LABELS = ("Name", "Address", "Date of Birth", "Occupation", "Sex", "Race", "Height", "Weight", "Hair Color", "Eye Color")
CHARGE_HEADERS = ("Charge", "Description", "Level", "Bail", "Charge Authority")


def _cell(tag: str, text: str, attrs: str = "") -> str:
    return f"<{tag}{attrs}>\n                {html.escape(text, quote=True)} \n            </{tag}>"


def kv_table(pairs, css="arrest-table") -> str:
    rows = "".join(
        f"<tr>{_cell('th', label + ':', ' scope=\"row\" class=\"rowheading\"')}{_cell('td', value)}</tr>\n"
        for label, value in pairs
    )
    return f'<table class="{css}"><caption>Info</caption><tbody>\n{rows}</tbody></table>'


def grid(charges, headers=CHARGE_HEADERS) -> str:
    head = "<tr>" + "".join(_cell("th", h, ' scope="col"') for h in headers) + "</tr>"
    rows = "".join("<tr>" + "".join(_cell("td", c) for c in row) + "</tr>\n" for row in charges)
    return f'<div id="sec2"><table><caption>Charges</caption><tbody>{head}\n{rows}</tbody></table></div>'


def entry(fields: dict, charges, with_grid=True) -> str:
    first = [(k, fields[k]) for k in BOOKING_LABELS if k in fields]
    second = [(k, v) for k, v in fields.items() if k not in BOOKING_LABELS]
    out = (
        '<div style="border-top:solid"><div style="margin-top:5px" id="sec1"><h2>X</h2>'
        f'<div class="div-left-half">{kv_table(first)}</div>'
        f'<div class="div-right-half">{kv_table(second, "personal-table")}</div></div>'
        '<div class="clear"></div>'
    )
    if with_grid:
        out += grid(charges)
    return out + '<div id="sec3"><a href="/custody/">link</a></div></div>'


def page(entries, banner=True) -> str:
    body = "".join(entry(f, c) for f, c in entries)
    head = "<p><span><strong>All persons: %d</strong></span></p>" % len(entries) if banner else ""
    return f"<!DOCTYPE html><html><head><meta charset='utf-8'><title>t</title></head><body>{head}{body}<br></body></html>"


def person(jail_id="000000101", **over) -> dict:
    """A complete, valid invented entry's fields."""
    fields = {
        "Jail Id": jail_id,
        "Orig Booking Date": "9/15/2016 4:15 PM",
        "Latest Charge Date": "9/16/2016 8:00 AM",
        "Arrest Date": "9/15/2016 1:05 PM",
        "Arrest Agency": "NORTH VALE POLICE",
        "Arrest Location": "12 ELM ST, VALEVIEW",
        "Name": "QUILLFEATHER, ROWAN",
        "Address": "VALEVIEW, CA",
        "Date of Birth": "2/3/1990",
        "Occupation": "COOK",
        "Sex": "M",
        "Race": "W",
        "Height": "5' 10\"",
        "Weight": "180",
        "Hair Color": "BRO",
        "Eye Color": "BLU",
    }
    fields.update(over)
    return fields
