"""Read raw cells from an .xlsx file. Column naming, casting and validation are left to Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from string import ascii_uppercase
from typing import NamedTuple
from xml.etree import ElementTree

# Worksheet size limits of the XLSX format.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384

_READ_BYTES = 64 << 10
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class SheetRow(NamedTuple):
    """A row's non-blank cells by 1-based column: all in ``texts``, numeric ones in ``numbers``."""

    number: int
    texts: dict[int, str]
    numbers: dict[int, str]


class Workbook:
    """Streams sheets row by row to limit memory use. Corrupt data raises when it is reached."""

    def __init__(self, content: bytes):
        self._archive = archive = zipfile.ZipFile(io.BytesIO(content))
        (workbook_part,) = [
            part
            for _, rel_type, part in _iter_relationships(archive, "")
            if rel_type == "officeDocument"
        ]
        relationships = list(_iter_relationships(archive, workbook_part))
        self._strings = [
            _parse_rich_text(item)
            for _, rel_type, part in relationships
            if rel_type == "sharedStrings"
            for item in _iter_elements(archive, part, "si")
        ]
        self._parts = {rel_id: part for rel_id, _, part in relationships}
        sheets = _iter_elements(archive, workbook_part, "sheet")
        self._sheets = {sheet.get("name"): _relationship_id(sheet) for sheet in sheets}

    def has(self, sheet: str) -> bool:
        return sheet in self._sheets

    def rows(self, sheet: str) -> Iterator[SheetRow]:
        """Yield the non-blank rows of a sheet, or nothing if the sheet does not exist."""
        if self.has(sheet):
            yield from _iter_rows(
                self._archive, self._parts[self._sheets[sheet]], self._strings
            )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the XML elements of a part that have the given tag, in any namespace."""
    parser = ElementTree.XMLPullParser()
    suffix = "}" + tag
    with archive.open(part) as stream:
        while data := stream.read(_READ_BYTES):
            parser.feed(data)
            parser.flush()
            for _, element in parser.read_events():
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()
    parser.close()


def _iter_relationships(
    archive: zipfile.ZipFile, part: str
) -> Iterator[tuple[str, str, str]]:
    """Yield the ID, type and target path of each relationship of ``part``."""
    folder, name = posixpath.split(part)
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        yield rel.get("Id"), posixpath.basename(rel.get("Type")), target


def _relationship_id(sheet: ElementTree.Element) -> str:
    (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
    return rel_id


def _iter_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_number = 0
    for row in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + tag for tag in ("v", "is")
        )
        texts, numbers, column = {}, {}, 0
        for cell in row:
            column = (
                _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                or column + 1
            )
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                text = "".join(map(_parse_rich_text, cell.findall(inline_tag)))
            elif text and cell_type == "s":
                text = shared_strings[int(text)]
            elif text and cell_type == "n":
                numbers[column] = text
            if text:
                texts[column] = text
        if texts:
            if not 1 <= row_number <= _MAX_ROWS or max(texts) > _MAX_COLUMNS:
                raise ValueError(f"Row {row_number} lies outside the sheet")
            yield SheetRow(row_number, texts, numbers)


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ascii_uppercase.index(letter) + 1
    return number


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    namespace = item.tag.partition("}")[0] + "}"
    elements = [item, *item.findall(f"{namespace}r")]
    text = "".join([element.findtext(f"{namespace}t", "") for element in elements])
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
