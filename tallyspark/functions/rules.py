"""Population rules as Column predicates.

Each predicate is total (never null): a null input fails the test unless the
rule says it passes, so filters and flags agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import ntz
from .providers import OWN_OFFICE_NAMES
from .text import is_false, is_true

# --- warehouse fact ---------------------------------------------------------

PUBLISHABLE_STATUSES = ("Active", "Pending")
UNSERVED_STATUSES = ("UNKNOWN", "Sold")


def publishable_fact() -> Column:
    """A warehouse row that ought to be served: active or pending, supported type,
    not a duplicate, not filtered, with a ZIP code and internet display allowed."""
    return is_true(F.col("house_status").isin(*PUBLISHABLE_STATUSES)) & _displayable_fact()


def unsold_fact() -> Column:
    """As ``publishable_fact``, for every status but unknown and sold."""
    return is_true(~F.col("house_status").isin(*UNSERVED_STATUSES)) & _displayable_fact()


def benchmark_fact() -> Column:
    """A warehouse row that a portal would show: not closed at the provider, not a duplicate and not filtered."""
    return is_true(~F.col("status").isin(*FEED_CLOSED_STATUSES)) & is_false("is_duplicated") & is_false("is_filter")


def _displayable_fact() -> Column:
    return (
        is_true(F.col("housetype") != "UNSUPPORTED")
        & is_false(F.col("is_duplicated"))
        & is_false(F.col("is_filter"))
        & F.col("zipcode").isNotNull()
        & is_true(F.col("internetentirelistingdisplay"))
    )


# --- serving documents ------------------------------------------------------

OFF_MARKET_STATUSES = ("UNKNOWN", "MLS_SOLD", "OFF-MARKET")
INDEXED_STATUSES = ("ACTIVE", "PENDING")
PREDICTION_STATUSES = ("ACTIVE", "PENDING", "CONTINGENT")
UNDISCLOSED = "Undisclosed Address"



def _status():
    return F.col("currentListing.listingStatus")


def _address():
    return F.col("location.address1")


def serving_indexed() -> Column:
    return is_true(_status().isin(*INDEXED_STATUSES)) & is_true(F.col("toIndex")) & is_false(F.col("toDelete"))


def address_disclosed() -> Column:
    """Document-store ``$ne``: a null address passes."""
    return _address().isNull() | (_address() != UNDISCLOSED)


def serving_on_market() -> Column:
    listing_type = F.col("currentListing.listingType")
    return (_status().isNotNull() & ~is_true(_status().isin(*OFF_MARKET_STATUSES))
            & address_disclosed() & (listing_type.isNull() | (listing_type != "IN_HOUSE")))


def serving_off_market() -> Column:
    return is_true(_status().isin(*OFF_MARKET_STATUSES))


def prediction_eligible() -> Column:
    return is_true(_status().isin(*PREDICTION_STATUSES))


def active_for_predictions() -> Column:
    """Active serving documents the prediction checks look at."""
    return prediction_eligible() & address_disclosed()


# --- replica eligibility profiles ---------------------------------------------

FEED_CLOSED_STATUSES = ("Withdrawn", "Canceled", "Closed", "Expired", "Delete")


def _common_listing_rules() -> Column:
    street = F.col("street_number")
    return (
        F.col("display_address").isNotNull() & (F.col("display_address") != "")
        & street.isNotNull() & ~street.isin("", " ", "0")
        & (F.col("state") == "CA")
        & ~F.lower(F.col("office_name")).isin(*OWN_OFFICE_NAMES)
        & (F.col("is_residential_lease").isNull() | (F.col("is_residential_lease") != "Y"))
    )


def _city_rules(allow_29_palms: bool) -> Column:
    city = F.col("city")
    low = F.lower(city)
    ok = (city.isNotNull() & (F.length(city) > 3)
          & ~low.contains("out of area") & ~low.contains("outside area") & ~low.contains("other"))
    no_digit = ~city.rlike("[0-9]")
    if allow_29_palms:
        no_digit = no_digit | (low == "29 palms")
    return ok & no_digit


def eligible_profile(profile: str) -> Column:
    """Listing rules of one eligibility profile: ``standalone``, ``six_months``, ``joined``, ``settled`` or ``undated``.

    Times are fixed for an as-of of 2026-07-01 00:00:00: the six-month window
    is replica updates strictly between 180 days and five hours back. A settled
    listing is a joined one that did not change in the last five hours.
    """
    price = F.col("listing_price")
    if profile == "standalone":
        rule = (price > 30000) & (F.col("mls_update_date") > ntz("2017-01-01 00:00:00")) & _city_rules(True)
    elif profile == "six_months":
        rule = ((price > 30000) & (F.col("last_update_date") > ntz("2026-01-02 00:00:00"))
                & (F.col("last_update_date") < ntz("2026-06-30 19:00:00")) & _city_rules(False))
    elif profile == "joined":
        rule = (price >= 30000) & (F.col("mls_update_date") > ntz("2017-01-01 00:00:00"))
    elif profile == "settled":
        rule = ((price >= 30000) & (F.col("mls_update_date") > ntz("2017-01-01 00:00:00"))
                & (F.col("mls_update_date") < ntz("2026-06-30 19:00:00")))
    elif profile == "undated":
        rule = price >= 30000
    else:
        raise ValueError(f"unknown profile {profile}")
    return F.coalesce(_common_listing_rules() & rule, F.lit(False))


PROFILES = ("standalone", "six_months", "joined")
