"""Unpack the first sheet of one workbook into rows of text.

This runs inside tasks, and is the only per-row Python in the library. It uses nothing else of the
package, so it can be sent to executors that do not have the package installed.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from string import ascii_letters, digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# What a damaged archive, damaged XML or a dangling index inside a workbook raises.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The built-in number formats of ECMA-376 that show a date or a time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[0-7][0-9A-Fa-f])_")
_MAX_COLUMNS = 16_384
_MAX_ROWS = 1_048_576
_SECONDS_PER_DAY = 86_400


class Workbook:
    """An ``.xlsx`` file. Opening it or reading its rows raises one of ``DAMAGE`` if it is none."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        book_path = self._links("")["officeDocument"]
        book = self._parse(book_path)
        parts = self._links(book_path)
        self._prefix = book.tag.removesuffix("workbook")
        first_sheet = book.findall("{*}sheets/{*}sheet")[0]
        attributes = {
            name.rpartition("}")[2]: value for name, value in first_sheet.items()
        }
        self._sheet_path = parts[attributes["id"]]
        self._counts_from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in book.findall("{*}workbookPr")
        )
        shared = (
            self._stream(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared_texts = [self._text(item) for item in shared]
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else ()
        )

    def first_sheet(self) -> dict[int, list[str | None]]:
        """The cells of each row by its number. Left-out, empty and error cells are None."""
        rows, number = {}, 0
        places: dict[str, int] = {}
        for row in self._stream(self._sheet_path, "row"):
            cells = row.findall(self._prefix + "c")
            first_address = cells[0].get("r", "") if cells else ""
            number = int(
                row.get("r") or first_address.lstrip(ascii_letters) or number + 1
            )
            if not 1 <= number <= _MAX_ROWS:
                raise ValueError(f"row {number} is outside the sheet")
            values, place = {}, -1
            for cell in cells:
                letters = cell.get("r", "").rstrip(digits)
                if letters and letters not in places:
                    places[letters] = _column_index(letters)
                place = places[letters] if letters else place + 1
                if (value := self._value(cell)) is not None:
                    values[place] = value
            rows[number] = [
                values.get(place) for place in range(max(values, default=-1) + 1)
            ]
        return rows

    def _value(self, cell: Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(self._prefix + "is")
            return None if inline is None else self._text(inline)
        stored = cell.findtext(self._prefix + "v")
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self._shared_texts[int(stored)]
        if kind == "n":
            return (
                self._time(stored)
                if cell.get("s", "0") in self._date_styles
                else stored
            )
        if kind == "b":
            return str(stored.strip() in ("1", "true"))
        if kind == "d":
            return stored.replace("T", " ").partition(".")[0].removesuffix("Z")
        return _unescape(stored)

    def _text(self, item: Element) -> str:
        """Plain or rich text, without the phonetic hints that may follow it."""
        runs = [item, *item.findall(self._prefix + "r")]
        return _unescape(
            "".join([run.findtext(self._prefix + "t", "") for run in runs])
        )

    def _time(self, stored: str) -> str:
        """A count of days as a time, or unchanged if no calendar reaches that far."""
        try:
            days = float(stored)
            # Spreadsheets count a 29 February 1900, which shifts the days before it.
            start = datetime(1899, 12, 31 if 0 < days < 60 else 30)
            if self._counts_from_1904:
                start = datetime(1904, 1, 1)
            return (
                start + timedelta(seconds=round(days * _SECONDS_PER_DAY))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return stored

    def _links(self, part: str) -> dict[str, str]:
        """The paths that a part points to, by the id and by the type of each link."""
        folder, name = posixpath.split(part)
        paths = {}
        for link in self._parse(posixpath.join(folder, "_rels", name + ".rels")):
            path = posixpath.normpath(
                posixpath.join(folder, link.attrib["Target"])
            ).lstrip("/")
            paths[link.attrib["Id"]] = paths[
                posixpath.basename(link.attrib["Type"])
            ] = path
        return paths

    def _parse(self, path: str) -> Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _stream(self, path: str, tag: str) -> Iterator[Element]:
        """The elements with a tag, each freed after use so that a large part is never held."""
        wanted = self._prefix + tag
        with self._archive.open(path) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag == wanted:
                    yield element
                    element.clear()


def _date_styles(styles: Element) -> set[str]:
    shows_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom.get("formatCode", ""))
        shows_date[int(custom.attrib["numFmtId"])] = bool(_DATE_LETTERS.search(code))
    formats = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index) for index, number in enumerate(formats) if shows_date.get(number)
    }


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"column {letters} is outside the sheet")
    return number - 1


def _unescape(text: str) -> str:
    """Restore control characters, which workbooks store in the form ``_x000D_``."""
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda found: chr(int(found[1], 16)), text)
