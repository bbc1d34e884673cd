"""Read and write the cells of one ``.xlsx`` workbook: the per-file step of a folder of workbooks.

An ``.xlsx`` file is a zip of XML parts: ``xl/workbook.xml`` names the
sheets, ``xl/_rels/workbook.xml.rels`` says which part holds each sheet,
``xl/sharedStrings.xml`` holds the text that cells refer to by number, and
each sheet part lists its non-empty cells as ``<c r="B2" t="s"><v>3</v></c>``.
Values are returned as text with a kind: ``s`` text, ``n`` number (dates
are numbers, spreadsheet serials), ``b`` boolean, ``e`` error.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _text(node) -> str:
    """All text runs under a string node, joined (rich text keeps only its characters, no phonetic hints)."""
    runs = [node, *node.findall(f"{MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{MAIN}t"))


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    parts = []
    for s in book.iter(f"{MAIN}sheet"):
        t = target[s.get(f"{REL}id")]
        part = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        parts.append((s.get("name"), part))
    return parts


def read_cells(data: bytes, sheet_pattern: str | None = None):
    """Yield ``(sheet, row, col, value, kind)`` for every non-empty cell, sheets in workbook order.

    ``sheet_pattern`` (a regex, case ignored) limits the sheets read.
    Raises on a file that is not a readable workbook.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        for sheet, part in _sheet_parts(z):
            if sheet_pattern and not re.search(sheet_pattern, sheet, re.I):
                continue
            for _, c in ET.iterparse(z.open(part)):
                if c.tag != f"{MAIN}c":
                    continue
                m = _REF.match(c.get("r", ""))
                kind = c.get("t", "n")
                v = c.find(f"{MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{MAIN}is")
                    value, kind = (_text(node) if node is not None else None), "s"
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "str":
                    value, kind = v.text, "s"
                else:
                    value = v.text
                c.clear()
                if m is None or value is None:
                    continue
                yield sheet, int(m.group(2)), column_number(m.group(1)), value, kind


def column_letters(n: int) -> str:
    """1 -> ``A``, 27 -> ``AA``."""
    letters = ""
    while n:
        n, last = divmod(n - 1, 26)
        letters = chr(65 + last) + letters
    return letters


def _cell(row: int, col: int, value) -> str:
    ref = f"{column_letters(col)}{row}"
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t></is></c>'
    if isinstance(value, dt.date):  # a serial number, shown by style 1 as a date
        return f'<c r="{ref}" s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{ref}"><v>{value!r}</v></c>'


def write_cells(cells) -> bytes:
    """A workbook with the ``(sheet, row, col, value)`` cells; values are text, numbers or dates."""
    sheets: dict[str, dict[int, list]] = {}
    for sheet, row, col, value in sorted(cells, key=lambda c: c[:3]):
        sheets.setdefault(sheet, {}).setdefault(row, []).append(_cell(row, col, value))
    main, rel, pkg = (f'xmlns="{ns.strip("{}")}"' for ns in (MAIN, REL, PKG_REL))
    kind = REL.strip("{}")
    office = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    parts = {f"xl/worksheets/sheet{i}.xml": f"<worksheet {main}><sheetData>" + "".join(
        f'<row r="{r}">{"".join(cs)}</row>' for r, cs in rows.items()) + "</sheetData></worksheet>"
        for i, rows in enumerate(sheets.values(), 1)}
    types = "".join(f'<Override PartName="/{part}" ContentType="{office}.worksheet+xml"/>' for part in parts)
    links = "".join(f'<Relationship Id="rId{i}" Type="{kind}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                    for i in range(1, len(sheets) + 1))
    named = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheets, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   f'<Override PartName="/xl/workbook.xml" ContentType="{office}.sheet.main+xml"/>'
                   f'<Override PartName="/xl/styles.xml" ContentType="{office}.styles+xml"/>{types}</Types>')
        z.writestr("_rels/.rels", f'<Relationships {pkg}><Relationship Id="rId1" Type="{kind}/officeDocument" '
                                  'Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<workbook {main} {rel.replace("xmlns", "xmlns:r")}><sheets>{named}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {pkg}>{links}<Relationship Id="rIdS" Type="{kind}/styles" '
                                                 'Target="styles.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {main}><fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
                   '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2"><xf/>'
                   '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        for part, xml in parts.items():
            z.writestr(part, xml)
    return out.getvalue()
