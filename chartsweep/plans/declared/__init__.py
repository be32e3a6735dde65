"""Bundled JSON cascade definitions, to use as is or as templates.

* ``strict_documents``: the document tables with guarded, pair and owner rules.
* ``customers``: customers with their orders, line items and events.
"""

from __future__ import annotations

from importlib.resources import files

from chartsweep.plans.cascade import Cascade


def load_cascade(name: str) -> Cascade:
    """Load the cascade defined in this package's ``<name>.json``."""
    return Cascade.from_json(
        files(__name__).joinpath(f"{name}.json").read_text("utf-8")
    )
