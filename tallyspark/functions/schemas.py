"""Schema documents turned into tests on Spark columns.

A schema lists the keys a record must have (``required``) and limits on their values (``properties``): ``type`` number or
integer, ``enum``, ``minimum``, ``maximum`` and ``pattern``. A document holds one schema for each gate, and under
``providers`` what single providers add to it or set otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = {"number": "decimal(38,10)", "integer": "bigint"}
# Each limit on a value: the ending of its rule's name, and the test that a present value must pass.
LIMITS = {
    "type": ("not_number", lambda value, kind: value.try_cast(NUMBER_TYPES[kind]).isNotNull()),
    "enum": ("unknown", lambda value, allowed: value.isin(*allowed)),
    "minimum": ("too_low", lambda value, least: value.try_cast("decimal(38,10)") >= least),
    "maximum": ("too_high", lambda value, most: value.try_cast("decimal(38,10)") <= most),
    "pattern": ("malformed", lambda value, pattern: value.rlike(pattern)),
}


def _tests(schema: dict, record: str) -> Iterator[tuple[str, str, Column]]:
    """(key, rule, test) of one schema; the tests of absent values pass, except those of required keys."""
    value = lambda key: F.try_element_at(F.col(record), F.lit(key))
    for key in schema.get("required", ()):
        yield "", f"missing_{key}", F.coalesce(F.length(F.trim(value(key))) > 0, F.lit(False))
    for key, limits in schema.get("properties", {}).items():
        for limit, setting in limits.items():
            ending, test = LIMITS[limit]
            yield key, f"{key}_{ending}", value(key).isNull() | F.coalesce(test(value(key), setting), F.lit(False))


def first_failure(document: dict, gates: tuple[str, ...], record: str = "data", provider: str = "provider_id") -> Column:
    """The first gate and rule that a text map fails, as a struct (``gate``, ``rule``), or null.

    What a provider says about a key replaces what the common schema says about it; its required keys come on top.
    """
    failures = []
    for gate in gates:
        own = {int(p): schemas[gate] for p, schemas in document.get("providers", {}).items() if gate in schemas}
        failed = lambda rule, test: F.when(~test, F.struct(F.lit(gate).alias("gate"), F.lit(rule).alias("rule")))
        for key, rule, test in _tests(document.get(gate, {}), record):
            replaced = [p for p, schema in own.items() if key in schema.get("properties", {})]
            failures.append(failed(rule, test | F.col(provider).isin(*replaced) if replaced else test))
        for p, schema in own.items():
            failures += [failed(rule, test | (F.col(provider) != p)) for _, rule, test in _tests(schema, record)]
    return F.coalesce(*failures)
