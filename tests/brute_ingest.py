"""A row-by-row Python statement of the collection rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
HOUR = re.compile(r"^[+-]?[0-9]+$")
MEASURES = ["precip", "humidity", "temp", "feels_like", "temp_min", "temp_max", "humidity_min",
            "wind_max", "uv_max"]
FC = ["temp_min", "temp_max", "wind_max", "uv_max", "humidity_min"]


def fold(s: str) -> str:
    s = s.strip()
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return s.strip()


def parse(text):
    if text is None:
        return None
    t = text.strip()
    if t == "":
        return Decimal("0.00")
    if not PLAIN.match(t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) <= Decimal("999.99") else None


def hour(label):
    if not HOUR.match(label):
        return None
    h = int(label)
    return h if 0 <= h <= 23 else None


def first_forecasts(forecasts):
    out = {}
    for f in forecasts:
        out.setdefault((f["station_id"], f["run_id"]), f)
    return out


def evaluate_row(r, fc):
    """(reason, observation dict) for one raw row with its run's forecast (or None)."""
    cells = r["cells"]
    if cells is None:
        return "null_cells", None
    folded = [fold(c) for c in cells]
    if len(folded) < 5:
        return "short_row", None
    if any(c == "" for c in folded[:5]):
        return "empty_cell", None
    h = hour(folded[0])
    if h is None:
        return "bad_hour", None
    if fc is None:
        return "no_forecast", None
    vals = [parse(c) for c in folded[1:5]] + [parse(fc[k]) for k in FC]
    if any(v is None for v in vals):
        return "bad_number", None
    cap = r["captured_at"]
    obs_at = dt.datetime(cap.year, cap.month, cap.day) + dt.timedelta(hours=h - 3)
    rec = dict(zip(["precip", "humidity", "temp", "feels_like"] + FC, vals))
    rec.update(station_id=r["station_id"], observed_at=obs_at, run_id=r["run_id"], row_no=r["row_no"],
               captured_at=cap)
    return None, rec


def ingest(raw_rows, forecasts, stored_keys):
    fcs = first_forecasts(forecasts)
    usable = []
    rejects = []
    for r in raw_rows:
        reason, rec = evaluate_row(r, fcs.get((r["station_id"], r["run_id"])))
        if reason:
            rejects.append((r["run_id"], r["row_no"], r["station_id"], reason))
        else:
            usable.append(rec)
    usable.sort(key=lambda x: (x["run_id"], x["row_no"]))
    seen = set(stored_keys)
    inserted = []
    for rec in usable:
        k = (rec["station_id"], rec["observed_at"])
        if k in seen:
            continue
        seen.add(k)
        inserted.append(rec)
    return usable, inserted, rejects


def page_text(fragment: str) -> str:
    t = re.sub(r"(?i)<br\s*/?>", "\n", fragment)
    t = re.sub(r"<[^>]*>", "", t)
    return htmllib.unescape(t).strip()


def parse_page(page_html: str):
    """(rows of cell texts or None, forecast dict or None) of one page."""
    rows = None
    m = re.search(r'(?is)class="(?:[^"]*\s)?highcharts-data-table(?:\s[^"]*)?"[^>]*>.*?<table\b[^>]*>(.*?)</table>',
                  page_html)
    if m:
        b = re.search(r"(?is)<tbody\b[^>]*>(.*?)</tbody>", m.group(1))
        body = b.group(1) if b else ""
        rows = [[page_text(c) for c in re.findall(r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>", tr)]
                for tr in re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr>", body)]
    fc = None
    blk = None
    for mm in re.finditer(r'(?is)<(\w+)\b([^>]*)>', page_html):
        cm = re.search(r'class\s*=\s*"([^"]*)"', mm.group(2))
        if cm and {"mb-3", "tabela-prev", "sem-hover"} <= set(cm.group(1).split()):
            end = page_html.find(f"</{mm.group(1)}", mm.end())
            blk = page_html[mm.end():end if end >= 0 else None]
            break
    if blk is not None:
        for tr in re.finditer(r'(?is)<tr\b([^>]*)>(.*?)</tr>', blk):
            cm = re.search(r'class\s*=\s*"([^"]*)"', tr.group(1))
            if not cm or "centro-tabela" not in cm.group(1).split():
                continue
            tds = [page_text(c) for c in re.findall(r"(?is)<td\b[^>]*>(.*?)</td>", tr.group(2))]
            if len(tds) >= 6:
                units = ["°C", "°C", "m/s", "%", "%"]
                fc = {k: tds[i].split("\n")[0].replace(u, "").strip()
                      for k, i, u in zip(FC, [0, 1, 2, 3, 5], units)}
                break
    return rows, fc
