"""Build small ``.xlsx`` files and read the sample workbooks with a deliberately naive parser."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

from leadledger.sources.uploads import WORKBOOK_SCHEMA
from tests.support import table

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles 1 and 2 are date formats; 3 and 4 are not, despite containing date pattern letters.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/>
<numFmt numFmtId="166" formatCode="[Red]0.00\\m"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
</cellXfs></styleSheet>"""


def _links(*targets):
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, start=1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'


def build_workbook_from_xml(rows_xml, shared_xml="", settings_xml=""):
    """Build a workbook whose first sheet is stored as ``sheet2.xml``, after a dummy ``sheet1.xml``."""
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings_xml}<sheets>
            <sheet name="Export" sheetId="2" r:id="rId2"/>
            <sheet name="Old" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            _build_text_rows_xml([["decoy"], ["decoy"]])
        ),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook(*rows):
    """Build a workbook of text cells, omitting cells whose value is None."""
    return build_workbook_from_xml(_build_text_rows_xml(rows))


def create_uploads_df(spark, *files):
    """Create an uploads DataFrame from ``(entity, content)`` pairs, with file IDs starting at 1."""
    rows = [
        (n, f"{n}/{entity}.xlsx", entity, data)
        for n, (entity, data) in enumerate(files, 1)
    ]
    return table(spark, WORKBOOK_SCHEMA, rows)


def _build_sheet_xml(rows_xml):
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _index_to_column_letters(index):
    quotient, remainder = divmod(index, 26)
    return (_index_to_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _build_text_rows_xml(rows):
    def build_cells_xml(row_number, row):
        return "".join(
            f'<c r="{_index_to_column_letters(column_index)}{row_number}" t="inlineStr">'
            f"<is><t>{html.escape(text)}</t></is></c>"
            for column_index, text in enumerate(row)
            if text is not None
        )

    return "".join(
        f'<row r="{n}">{build_cells_xml(n, row)}</row>'
        for n, row in enumerate(rows, start=1)
    )


def parse_cells_with_regex(content):
    """Parse the first sheet into ``{(row, column): text}``, or return None for an invalid ZIP file.

    The regex patterns support only the sample workbooks.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    first_rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'"{first_rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    cells = {}
    pattern = r'(?s)<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>'
    for column_letter, row, attributes, body in re.findall(
        pattern, parts[f"xl/{sheet_path}"]
    ):
        text = extract_text(body)
        if 't="s"' in attributes:
            text = extract_text(shared_strings[int(text)])
        elif 't="b"' in attributes:
            text = str(text == "1")
        elif 't="e"' in attributes:
            text = ""
        elif re.search('s="[123]"', attributes):
            timestamp = datetime(1899, 12, 30) + timedelta(
                days=float(text), seconds=0.5
            )
            text = f"{timestamp:%Y-%m-%d %H:%M:%S}"
        cells[int(row), ord(column_letter) - ord("A") + 1] = text
    return cells
