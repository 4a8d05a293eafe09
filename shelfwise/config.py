"""Business rules as configuration.

The scorecard's product lists, pack sizes and bill-value bands are parameters with the
chain's current values as defaults, so a new offer or band is a configuration change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Period:
    """An inclusive range of bill dates."""

    start: dt.date = dt.date(2023, 5, 1)
    end: dt.date = dt.date(2023, 5, 31)


@dataclass(frozen=True)
class ScorecardRules:
    """Offer, pack and category rules of the salesperson scorecard."""

    # Carry bags: their amount counts, their quantity is zeroed before any quantity measure.
    carry_bag_products: tuple[int, ...] = (3905,)
    # A line is on a scheme when its promotion name contains this text (case-sensitive).
    scheme_marker: str = "SCHEME"
    # Scheme lines of these products are sold in packs: quantity is divided by the pack size.
    pack_sizes: tuple[tuple[int, int], ...] = ((9944, 5), (9947, 5), (15828, 2))
    # Products whose scheme lines count as offer sales.
    offer_products: tuple[int, ...] = (9944, 4535, 15828, 18686, 18746, 18542, 18707, 9947)
    # Products whose discount-promotion lines add to the offer quantity (not the offer sale).
    discount_products: tuple[int, ...] = (18542,)
    discount_marker: str = "Disc 2 Perc"
    # Category tests on the product's label: substring tests and exact-value tests.
    generic_markers: tuple[str, ...] = ("Generic", "Private")
    otc_marker: str = "OTC"
    branded_otc_labels: tuple[str, ...] = ("Branded OTC",)
    generic_otc_labels: tuple[str, ...] = ("Generic OTC",)
    generic_medicine_labels: tuple[str, ...] = ("Generic Medicine", "Private Label")
    branded_medicine_labels: tuple[str, ...] = ("Branded Direct Medicine", "Branded Medicine")
    new_customer_type: str = "NEW"
    chronic_label: str = "Chronic"
    acute_label: str = "Acute"
    # Bill-value bands (name, low, high, low_closed, high_closed); values exactly on 150 or
    # 500 fall in no band.
    value_bands: tuple[tuple[str, float | None, float | None, bool, bool], ...] = (
        ("less150bill", None, 150, False, False),
        ("less300bill", 150, 300, False, True),
        ("less500bill", 300, 500, False, False),
        ("gret500bill", 500, None, False, False),
    )


@dataclass(frozen=True)
class RepeatRules:
    """Rules of the repeat-customer report."""

    lookback_months: int = 3
    # Generic sale in the repeat report uses these exact labels.
    generic_labels: tuple[str, ...] = ("Generic Medicine", "Private Labels")


DEFAULT_PERIOD = Period()
DEFAULT_RULES = ScorecardRules()
DEFAULT_REPEAT = RepeatRules()


@dataclass(frozen=True)
class DocumentParams:
    """Caller-supplied constants of the accounting documents."""

    place_of_supply: str = "24"
    service_item_id: str = "SVC-1"
    account_id: str = "ACC-1"
    extra: dict = field(default_factory=dict)
