"""Provider reference values.

These small fixed tables are written as Spark map literals, so lookups
compile into the projection instead of becoming joins.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

# Serving vendor code of each provider id, as carried in currentListing.mlsVendorType.
VENDOR_CODES = {1: "AXMLS", 2: "CRDATA", 3: "QFBOARD", 4: "BNASSOC", 5: "SPMLS", 7: "MVLIST", 9: "EHBOARD"}

# Originating system name each provider's own listings carry.
SYSTEM_NAMES = {1: "axmls", 2: "crdata", 3: "qfboard", 4: "bnassoc", 5: "spmls", 7: "mvlist", 9: "ehboard"}

# Portal export source names of the known providers, in provider order.
PORTAL_SOURCES = ("AX MLS", "CR Data Share", "QF Board", "BN Assoc", "SP MLS", "MV List", "EH Board")

# Names under which the operator's own brokerage lists homes; its listings are not expected downstream.
OWN_OFFICE_NAMES = ("brightkey homes", "brightkey homes, inc.", "brightkey homes inc", "brightkey homes, inc")

# Provider aliases used by feeds and jobs, derived by rule from the system names:
# the numeric id as text, the system name, the vendor code and the
# portal source name all resolve to (provider id, market "ca_<system>", serving vendor code).
def provider_aliases() -> list[tuple[str, int, str, str]]:
    rows, seen = [], set()
    for (pid, system), source in zip(SYSTEM_NAMES.items(), PORTAL_SOURCES):
        code = VENDOR_CODES[pid]
        for alias in (str(pid), system, code.lower(), source.lower()):
            if alias not in seen:
                seen.add(alias)
                rows.append((alias, pid, f"ca_{system}", code))
    return rows


def map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def provider_of_vendor_code(code: str | Column) -> Column:
    """Provider id from a serving vendor code, compared upper-cased; null when unknown."""
    inverse = {v: k for k, v in VENDOR_CODES.items()}
    return F.try_element_at(map_literal(inverse), F.upper(col(code))).cast("int")


def vendor_code_of(provider_id: str | Column) -> Column:
    return F.try_element_at(map_literal(VENDOR_CODES), col(provider_id).cast("int"))


def system_name_of(provider_id: str | Column) -> Column:
    return F.try_element_at(map_literal(SYSTEM_NAMES), col(provider_id).cast("int"))


def portal_source_group(source: str | Column) -> Column:
    """Known portal source in its listed spelling, matched trimmed and case-folded; else ``other``."""
    folded = {name.lower(): name for name in PORTAL_SOURCES}
    return F.coalesce(F.try_element_at(map_literal(folded), F.lower(F.trim(col(source)))), F.lit("other"))
