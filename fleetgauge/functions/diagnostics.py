"""Parse performance counters from Azure diagnostics extension settings."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS = ("counter", "sample_rate", "unit", "label")


def decode_config_xml(settings: Column) -> Column:
    """Decode the Base64 ``xmlCfg`` setting; null if the JSON, Base64 or UTF-8 is malformed.

    Spark's parsers accept single quotes, trailing text after the object, and Base64 with whitespace
    or missing padding. Here these indicate corrupt data, so they are rejected before decoding.
    """
    # Append a sentinel, which is only parsed if the settings are complete with no trailing text.
    wrapped = F.concat(F.lit("["), settings, F.lit(",{}]"))
    parsed = F.from_json(
        wrapped, "array<struct<xmlCfg:string>>", {"allowSingleQuotes": "false"}
    )

    def decode(values: Column) -> Column:
        encoded = F.get(values, 0)
        is_base64 = encoded.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
            F.length(encoded) % 4 == 0
        )
        raw = F.when(
            (F.size(values) == 2) & is_base64, F.try_to_binary(encoded, F.lit("base64"))
        )
        return F.try_validate_utf8(raw.cast("string"))

    return F.get(F.transform(F.array(parsed["xmlCfg"]), decode), 0)


def parse_configured_counters(settings: Column) -> Column:
    """Return the configured counters in document order, or null if the settings are malformed.

    Spark's XML functions either require fixed nesting or fail the task on malformed XML, so an
    Arrow UDF parses the output of :func:`decode_config_xml`, once per distinct document per batch.
    The helpers are nested so that executors can run the UDF without this package installed.
    """

    def has_tag(element: ElementTree.Element, local_name: str) -> bool:
        return element.tag.rpartition("}")[2] == local_name

    def parse_counter(element: ElementTree.Element) -> tuple[str | None, ...]:
        labels = (
            child.get("displayName")
            for child in element
            if has_tag(child, "annotation")
        )
        return *map(element.get, ("counterSpecifier", "sampleRate", "unit")), next(
            labels, None
        )

    def parse_xml(document: str) -> list[tuple[str | None, ...]] | None:
        try:
            elements = ElementTree.fromstring(document).iter()
        except (ValueError, ElementTree.ParseError):
            return None
        return [
            parse_counter(e)
            for e in elements
            if has_tag(e, "PerformanceCounterConfiguration")
        ]

    @F.arrow_udf(f"array<struct<{','.join(f'{field}:string' for field in _FIELDS)}>>")
    def read_counters(documents: pa.Array) -> pa.Array:
        dtype = pa.list_(pa.struct([(field, pa.string()) for field in _FIELDS]))
        encoded = documents.dictionary_encode()
        return pa.array(map(parse_xml, encoded.dictionary.to_pylist()), dtype).take(
            encoded.indices
        )

    return read_counters(decode_config_xml(settings))
