"""Helpers for parsing untrusted XML and sanitizing text for XML output.

Spark's ``xpath`` functions fail the job on a malformed document, and ``from_xml`` checks neither
the root element's name nor trailing content. This module therefore parses each document once with
the standard library, in Arrow batches. External entities are never fetched; a document that uses
one is treated as malformed. Namespaces are not processed: names are taken verbatim, and ``xmlns``
is an ordinary attribute.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from sluiceway.functions.text import empty_to_null

XML_WHITESPACE = " \t\r\n"

# Everything outside the Char production of XML 1.0, plus CR, which parsers normalize to LF.
UNSUPPORTED_CHAR_PATTERN = (
    r"[^\t\n\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)


def parse_xml_document(
    text: Column, extract: Callable[[Element], Any], schema: str
) -> Column:
    """Parse XML and return ``extract(root)`` typed as ``schema``; null if the XML is malformed."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def read_document(document: str | None) -> Any:
        try:
            root = _parse(document or "")
        except expat.ExpatError:
            return None
        return extract(root)

    @F.arrow_udf(result_type)
    def read_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            [read_document(document) for document in documents.to_pylist()], arrow_type
        )

    return read_xml(text)


def element_text(element: Element | None) -> str | None:
    """Return all text inside an element, trimmed; None if the element is missing or blank."""
    if element is None:
        return None
    return "".join(element.itertext()).strip(XML_WHITESPACE) or None


def sanitize_xml_text(text: Column) -> Column:
    """Remove characters that XML cannot preserve and trim; null if the result is empty."""
    return empty_to_null(
        F.btrim(
            F.regexp_replace(text, UNSUPPORTED_CHAR_PATTERN, ""), F.lit(XML_WHITESPACE)
        )
    )


def _parse(document: str) -> Element:
    def reject_entity(*_: object) -> None:
        raise expat.ExpatError("the document uses an entity that it does not define")

    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = reject_entity
    parser.Parse(document, True)
    return builder.close()
