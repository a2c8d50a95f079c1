"""Relational operators the layered loads are built from."""

from stratiform.operators.anti_join import not_in, present_in
from stratiform.operators.components import connected_components, joined_components
from stratiform.operators.dealing import join_dealt_anew
from stratiform.operators.latest import latest_per_key
from stratiform.operators.numbering import high_water_mark, number_rows, total_order
from stratiform.operators.once import worked_out_once
from stratiform.operators.versions import value_versions

__all__ = [
    "connected_components",
    "join_dealt_anew",
    "joined_components",
    "high_water_mark",
    "latest_per_key",
    "not_in",
    "number_rows",
    "present_in",
    "total_order",
    "value_versions",
    "worked_out_once",
]
