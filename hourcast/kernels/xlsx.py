"""Reads columns A and B of the first sheet of an .xlsx file (ECMA-376)."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

# Offset in days from the default Excel epoch to the epoch of workbooks flagged `date1904`.
DAYS_TO_1904 = 1462

Cell = float | str | None


def read_first_two_columns(payload: bytes) -> Iterator[tuple[int, Cell, Cell]]:
    """Yield each row's number and cell values: a float, a string, or None for any other type.

    Numbers in column A are treated as timestamps and returned as days since 1899-12-30.
    """
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        sheet_path, shared_strings = _read_sheet_path_and_shared_strings(
            archive, workbook
        )
        flags = [
            options.get("date1904") for options in workbook.iterfind("{*}workbookPr")
        ]
        epoch_offset = DAYS_TO_1904 if {"1", "true"}.intersection(flags) else 0
        row_num = 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_num = int(row.get("r", row_num + 1))
            cells = {
                cell.get("r", column).rstrip("0123456789"): _parse_cell(
                    cell, shared_strings
                )
                for column, cell in zip("AB", row)
            }
            cell_a = cells.get("A")
            yield row_num, (
                cell_a + epoch_offset if isinstance(cell_a, float) else cell_a
            ), cells.get("B")


def _read_sheet_path_and_shared_strings(
    archive: zipfile.ZipFile, workbook
) -> tuple[str, list[str]]:
    """Return the archive path of the workbook's first sheet and the shared strings table."""
    paths_by_id, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        paths_by_id[rel.get("Id")] = path
        if rel.get("Type").endswith("/sharedStrings") and path in archive.namelist():
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, path, "si")
            ]
    attributes = workbook.find("{*}sheets/{*}sheet").attrib
    (rel_id,) = (value for name, value in attributes.items() if name.endswith("}id"))
    return paths_by_id[rel_id], shared_strings


def _iter_elements(archive: zipfile.ZipFile, path: str, tag: str) -> Iterator:
    suffix = "}" + tag
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_text(item) -> str:
    return "".join(
        part.text or "" for part in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_cell(cell, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.findall("{*}is"))
    content = cell.findtext("{*}v")
    try:
        if content and cell_type == "n":
            return float(content)
        if content and cell_type == "s":
            return shared_strings[int(content)]
    except (ValueError, IndexError):
        return None
    return content if cell_type == "str" else None
