"""Read cell text from an xlsx file. Runs in Python workers and needs only the standard library."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_ROWS = 1_048_576

# OOXML escape for characters that XML disallows. Excludes surrogates, which are not characters.
_ESCAPE = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class Workbook:
    """An xlsx workbook reader. `sheets` maps sheet names, in tab order, to their OOXML part paths.

    `main` is the path of the workbook part, and `styles` the path of the styles part, if present.
    A corrupt file may raise any ZIP, decompression or XML parsing exception.
    """

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self.main = dict(self._links("").values())["officeDocument"]
        rels = self._links(self.main)
        self.sheets = {
            sheet.attrib["name"]: rels[_get_relationship_id(sheet)][1]
            for sheet in self._parse(self.main).iterfind("{*}sheets/{*}sheet")
        }
        if not self.sheets:
            raise ValueError("a workbook has at least one sheet")
        strings_part, self.styles = map(
            dict(rels.values()).get, ["sharedStrings", "styles"]
        )
        self._strings = (
            [_extract_text(item) for item in self._parse(strings_part)]
            if strings_part
            else []
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's number and its non-empty cells by column number, both 1-based."""
        row_no = 0
        with self._archive.open(self.sheets[sheet]) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag.endswith("}row"):
                    prev_row_no, row_no = row_no, int(element.get("r", row_no + 1))
                    if not prev_row_no < row_no <= MAX_ROWS:
                        raise ValueError(
                            f"row {row_no} cannot follow row {prev_row_no}"
                        )
                    yield row_no, self._cells(element)
                    element.clear()

    def drawing(self, sheet: str) -> str | None:
        """Return the path of the drawing part that anchors a sheet's images, or None."""
        try:
            return dict(self._links(self.sheets[sheet]).values()).get("drawing")
        except KeyError:
            return None

    def _cells(self, row: Element) -> dict[int, str]:
        namespace = row.tag.removesuffix("row")
        inline_tag = namespace + "is"
        value_tag = namespace + "v"
        cells, column = {}, 0
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            column = column_number(address) if address else column + 1
            inline = cell.find(inline_tag)
            text = cell.findtext(value_tag) if inline is None else _extract_text(inline)
            if text and cell.get("t") == "s":
                text = self._strings[int(text)]
            if text:
                cells[column] = text
        return cells

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the relationships of `part` as a mapping from ID to (type, target path)."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }


def _get_relationship_id(sheet: Element) -> str | None:
    return next((value for name, value in sheet.items() if name.endswith("}id")), None)


def column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, skipping phonetic guides."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(child.findtext("{*}t", ""))
    text = "".join(fragments)
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
