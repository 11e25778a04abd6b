"""Settings of one scoring run.

Every threshold, point value, alias list and text rule the job applies lives
here, as defaults of one frozen object, so a run can be re-parameterised
without touching the transformation code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell values that the registry exports use for "missing". A value exactly equal
# to one of them (case-sensitive, no trimming) is read as null.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Header aliases, in priority order, for each field the job binds.
PARCEL_PART_RULES: tuple[tuple[str, str, str], ...] = (
    ("boro", "block", "lot"),
    ("borough", "block", "lot"),
)
PARCEL_KEY_ALIASES: tuple[str, ...] = ("bbl", "borough_block_lot", "boro_block_lot")
ZIP_ALIASES: tuple[str, ...] = ("zipcode", "zip", "zip_code")
UNITS_ALIASES: tuple[str, ...] = ("unitsres", "units_res", "residential_units")
UNITS_FALLBACK_ALL: tuple[str, ...] = ("units", "res")
YEAR_ALIASES: tuple[str, ...] = ("yearbuilt", "year_built")
LANDUSE_ALIASES: tuple[str, ...] = ("landuse", "land_use")
REGISTRATION_ID_ALIASES: tuple[str, ...] = ("registrationid", "registration_id")
NAME_ALIASES: tuple[str, ...] = (
    "managing_agent",
    "managingagent",
    "agent_name",
    "agentname",
    "contact_name",
    "ownername",
    "owner_name",
    "ownercorpname",
    "corporateownername",
    "registrant_name",
    "business_name",
    "company_name",
    "name",
    "entity_name",
)
NAME_FALLBACK_ANY: tuple[str, ...] = ("name", "owner", "agent", "entity", "company")
ADDRESS_ALIASES: tuple[str, ...] = (
    "mailing_address",
    "mailingaddress",
    "businessaddress",
    "business_address",
    "address",
    "contact_address",
    "streetaddress",
    "street_address",
)
PHONE_ALIASES: tuple[str, ...] = (
    "phone",
    "phone1",
    "businessphone",
    "business_phone",
    "contact_phone",
    "phonenumber",
    "phone_number",
)

# Input tables of a run: (table name, required).
INPUT_TABLES: tuple[tuple[str, bool], ...] = (
    ("contacts", True),
    ("registrations", True),
    ("lots", True),
    ("violations", False),
)
# File names tried for each input, in order, inside a data folder.
INPUT_FILE_CANDIDATES: dict[str, tuple[str, ...]] = {
    "contacts": ("contacts.parquet", "contacts.csv", "hpd_contacts.csv"),
    "registrations": ("registrations.parquet", "registrations.csv", "hpd_registrations.csv"),
    "lots": ("lots.parquet", "lots.csv", "pluto.csv"),
    "violations": ("violations.parquet", "violations.csv", "hpd_violations.csv"),
}
# Columns of the registry extracts that are not text, by normalized name.
COLUMN_TYPES: dict[str, str] = {
    "registrationcontactid": "bigint",
    "buildingid": "bigint",
    "violationid": "bigint",
    "lastregistrationdate": "timestamp_ntz",
    "registrationenddate": "timestamp_ntz",
    "inspectiondate": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}
REGIONS_FILE_CANDIDATES: tuple[str, ...] = ("neighborhood_zips.parquet", "neighborhood_zips.csv")

# Target neighborhoods used when a data folder has no neighborhood list:
# (label, name, ZIP codes).
DEFAULT_REGIONS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("UES", "Upper East Side (Manhattan)", ("10021", "10028", "10075")),
    ("BAY_RIDGE", "Bay Ridge (Brooklyn)", ("11209",)),
    ("FH_REGO", "Forest Hills / Rego Park (Queens)", ("11375", "11374")),
)


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


@dataclass(frozen=True)
class ScoringConfig:
    """Thresholds and point values of the manager scoring job."""

    unit_min: float = 25
    unit_max: float = 120
    mixed_use_code: str = "04"
    density_min_buildings: int = 3
    portfolio_min_buildings: int = 5
    multi_zip_min: int = 2
    portfolio_buildings_points: int = 15
    portfolio_units_min: float = 300
    portfolio_units_points: int = 15
    violation_quantile: float = 0.75
    violation_points: int = 25
    revenue_avg_min: float = 40
    revenue_avg_max: float = 100
    revenue_avg_points: int = 15
    mixed_use_points: int = 10
    density_points: int = 20
    score_cap: int = 100
    tier_a_min: int = 75
    tier_b_min: int = 50
    # Text that a missing contact name, address or phone becomes.
    missing_text: str = "nan"
    # Cleaned values treated as "no value" when picking a manager's address/phone.
    placeholder_words: tuple[str, ...] = ("nan", "none")
    null_tokens: tuple[str, ...] = field(default=NULL_TOKENS)
    # Column that orders a manager's contact rows ("first" address and phone).
    contact_order_column: str = "registrationcontactid"

    def manager_note(self) -> str:
        """Fixed per-manager note describing the filters behind the flags."""
        return (
            f"UnitsRes filtered {_num(self.unit_min)}-{_num(self.unit_max)}; "
            f"Density flag uses same-ZIP heuristic (>={self.density_min_buildings} buildings/ZIP). "
            f"Mixed-use inferred from PLUTO LandUse=='{self.mixed_use_code}'."
        )

    def units_filter_note(self) -> str:
        return f"{_num(self.unit_min)}-{_num(self.unit_max)} UnitsRes inclusive"


DEFAULT_CONFIG = ScoringConfig()
