"""Mappings from states to sales regions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RegionMapping = Mapping[str, Sequence[str]]

# States by region. Reports have always used a shorter list for sellers than for customers.
CUSTOMER_REGIONS: RegionMapping = {
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "South": ("PR", "SC", "RS"),
    "Northeast": ("BA", "CE", "PE"),
    "Central-West": ("GO", "MT", "MS", "DF"),
    "North": ("AM", "PA"),
}
SELLER_REGIONS: RegionMapping = {
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "South": ("PR", "SC", "RS"),
    "Northeast": ("BA", "CE", "PE"),
    "Central-West": ("GO", "MT"),
}
OTHER_REGION = "Other"


def state_to_region(state: Column, regions: RegionMapping) -> Column:
    """Map a state to its region by exact match; unmatched and null states map to `Other`."""
    cases = [F.when(state.isin(*states), region) for region, states in regions.items()]
    return F.coalesce(*cases, F.lit(OTHER_REGION))
