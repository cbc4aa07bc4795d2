"""HTML entities as characters."""

from __future__ import annotations

from functools import lru_cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTITY = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


@lru_cache(maxsize=1)
def _named() -> str:
    """All entity names of HTML 5 and their characters, as one text that Spark splits into a map once per query."""
    return "\x01".join(f"{name[:-1]}\x02{char}" for name, char in html5.items() if name.endswith(";"))


def decode_entities(text: Column) -> Column:
    """Text with every named, decimal and hexadecimal entity replaced by its character, once; unknown ones stay.

    The text is cut at each ``&``, so what an entity stands for is never taken for the start of another one.
    """
    names = F.str_to_map(F.lit(_named()), F.lit("\x01"), F.lit("\x02"))

    def decode(part: Column) -> Column:
        name = F.regexp_extract(part, _ENTITY, 1)
        code = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).when(
            name.startswith("#"), F.substring(name, 2, 7)).try_cast("int")
        valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).when(
            ~name.startswith("#"), F.try_element_at(names, name))
        return F.coalesce(F.concat(char, F.substring(part, F.length(name) + 2, F.length(part))), F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    decoded = F.concat(F.get(parts, F.lit(0)), F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), decode), ""))
    return F.when(F.contains(text, F.lit("&")), decoded).otherwise(text)
