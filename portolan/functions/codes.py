"""Country and product code conventions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LEVELS = (2, 4, 6)
MINERAL_FUELS_CHAPTER = "27"

# ISO codes of the minor territories excluded from all analysis.
EXCLUDED_TERRITORIES = (
    "AIA ANT ATA BVT IOT CXR CCK COK FLK ATF HMD VAT MYT MSR NIU NFK PCN SHN SPM SGS TKL UMI "
    "WLF ESH"
).split()

# Maps ISO codes in the country profiles to the legacy codes used by the trade source.
PROFILE_TO_TRADE_ISO = {"ABW": "ARB", "ROU": "ROM", "TLS": "TMP"}

# Country codes of the trade source that differ from the numeric ISO codes of map shapes.
COUNTRY_TO_MAP_CODE = {842: 840, 699: 356, 381: 380, 251: 250, 579: 578, 757: 756}

# The 15 product sections, keyed by their first chapter.
SECTIONS = {
    1: "Animals & animal products",
    6: "Vegetable products",
    15: "Foodstuffs",
    25: "Mineral products",
    28: "Chemicals and allied industries",
    39: "Plastics & rubber",
    41: "Hides, skins, leather & fur",
    44: "Wood and wood/paper products",
    50: "Textiles",
    64: "Footwear & headgear",
    68: "Stone & glass",
    72: "Metals",
    84: "Machinery/electrical",
    86: "Transportation",
    90: "Miscellaneous",
}


def validate_code_level(code_level: int) -> None:
    """Raise ``ValueError`` if the digit count is not a level of the product classification."""
    if code_level not in CODE_LEVELS:
        raise ValueError(f"code_level must be one of {CODE_LEVELS}, not {code_level!r}")


def recode(code: str, replacements: Mapping) -> Column:
    """Map codes through ``replacements``, leaving unmapped codes unchanged."""
    cases = " ".join(f"WHEN {old!r} THEN {new!r}" for old, new in replacements.items())
    return F.expr(f"CASE {code} {cases} ELSE {code} END")


def to_map_code(country: str) -> Column:
    """Convert a trade source country code to the zero-padded three-digit code used by maps."""
    return F.format_string("%03d", recode(country, COUNTRY_TO_MAP_CODE))


def is_excluded_territory(iso: str) -> Column:
    """Check whether the ISO code belongs to an excluded territory."""
    return F.expr(f"{iso} IN {tuple(EXCLUDED_TERRITORIES)}")


def is_mineral_fuel(cmd: str, code_level: int) -> Column:
    """Check whether a numeric product code, once zero-padded, is in the mineral fuels chapter."""
    return F.lpad(F.col(cmd).cast("string"), code_level, "0").startswith(
        MINERAL_FUELS_CHAPTER
    )


def section_name(chapter: str) -> Column:
    """Return the section name for a chapter number, or null if it is below the first chapter."""
    cases = (
        f"WHEN {chapter} >= {first_chapter} THEN {name!r}"
        for first_chapter, name in SECTIONS.items()
    )
    return F.expr(f"CASE {' '.join(reversed(list(cases)))} END")
