"""Job parameters: the sample period, the common-stock universe and the investor types."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Parameters shared by every pipeline.

    ``start`` and ``end`` bound the sample period, both ends included.
    The universe codes select ordinary common shares of US-incorporated
    operating companies. ``investor_types`` are the yearly investor types
    (dedicated, quasi-indexer, transient) that get their own ownership ratio.
    """

    start: str = "2020-01-01"
    end: str = "2025-12-31"
    share_type: str = "NS"
    security_type: str = "EQTY"
    security_subtype: str = "COM"
    us_incorporated: str = "Y"
    issuer_types: tuple[str, ...] = ("ACOR", "CORP")
    investor_types: tuple[str, ...] = ("DED", "QIX", "TRA")
    # Investment styles: large value, large growth, small growth, small value.
    styles: tuple[str, ...] = ("LVA", "LGR", "SGR", "SVA")


DEFAULT = Params()
