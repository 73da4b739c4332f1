"""Column expressions for catalog text: addresses, stored times and attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored entity times are accepted in these shapes only: a bare date, or a date
# and time separated by a space or 'T', with an optional fraction of 1 to 6 digits.
CATALOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(c: Column | str) -> Column:
    """An entity id as text; integral ids become their decimal text."""
    return _col(c).cast("string")


def entity_address(run: Column | str, chapter: Column | str, entity_id: Column | str) -> Column:
    """Address of an entity in an archive: ``<run>/chapters/<chapter>/<encoded id>``.

    The id is form-encoded (UTF-8 bytes; letters, digits and ``.-*_`` kept, a
    space becomes ``+``, every other byte ``%XX``), so it holds no ``/`` and two
    different ids never share an address or a path prefix.
    """
    return F.concat_ws(
        "/", _col(run), F.lit("chapters"), _col(chapter), F.url_encode(id_text(entity_id))
    )


def parse_catalog_time(c: Column | str) -> Column:
    """Reads a stored entity time; anything outside the accepted shapes is NULL.

    A bare date means midnight. 'None', empty text and impossible dates give NULL.
    """
    s = _col(c)
    normalized = F.regexp_replace(s, "T", " ")
    return F.when(s.rlike(CATALOG_TIME_PATTERN), normalized.try_cast("timestamp_ntz"))


def attribute_map(c: Column | str) -> Column:
    """Turns ``key=value`` texts into a map.

    Each element splits at its first '='; elements without '=' are dropped; a
    repeated key keeps its first position and its last value. NULL gives an
    empty map.
    """
    arr = F.coalesce(_col(c), F.array().cast("array<string>"))
    pairs = F.transform(
        F.filter(arr, lambda x: F.instr(x, "=") > 0),
        lambda x: F.struct(
            F.substring_index(x, "=", 1).alias("key"),
            F.substring(x, F.instr(x, "=") + 1, F.length(x)).alias("value"),
        ),
    )
    firsts = F.filter(
        pairs,
        lambda p, i: ~F.exists(F.slice(pairs, F.lit(1), i), lambda q: q["key"] == p["key"]),
    )
    merged = F.transform(
        firsts,
        lambda p: F.struct(
            p["key"].alias("key"),
            F.element_at(F.filter(pairs, lambda q: q["key"] == p["key"]), -1)["value"].alias("value"),
        ),
    )
    return F.map_from_entries(merged)


def split_arguments(arguments: list[str] | tuple[str, ...]) -> dict[str, str]:
    """Splits ``key=value`` arguments at the first '='; a later key overrides."""
    out: dict[str, str] = {}
    for arg in arguments:
        if "=" not in arg:
            raise ValueError(f"argument {arg!r} is not key=value")
        key, value = arg.split("=", 1)
        out[key] = value
    return out
