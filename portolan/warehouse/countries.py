"""The trade source's country list, enriched with profiles and indicators from a second source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.codes import PROFILE_TO_TRADE_ISO, is_excluded_territory, recode
from portolan.functions.text import ascii_fold, try_cast_digits, parse_finite_double
from portolan.operators.keys import keep_latest_by_key

WORLD_CODE = 0
COUNTRY_SCHEMA = (
    "code bigint, ctry_name string, iso2 string, iso string, latitude double, longitude double, "
    "world_region string, income_level string"
)


def clean_countries(country_list: DataFrame) -> DataFrame:
    """Clean the country list, dropping the world, aggregates (no ISO code) and minor territories."""
    valid = country_list.filter(f"code != {WORLD_CODE} AND iso != 'NULL'").filter(
        ~is_excluded_territory("iso")
    )
    return valid.select(
        "code",
        "ctry_name",
        ascii_fold("ctry_name").alias("ascii_name"),
        F.expr("nullif(iso2, 'NULL') AS iso2"),
        "iso",
        try_cast_digits("start_yr", "int").alias("start_yr"),
        try_cast_digits("end_yr", "int").alias("end_yr"),
    )


def exists_throughout(first_yr: int | str, last_yr: int | str) -> Column:
    """Check that a cleaned country exists for a whole range, given as years or year columns."""
    return F.expr(f"start_yr <= {first_yr} AND end_yr >= {last_yr}")


def filter_country_profiles(profiles: DataFrame) -> DataFrame:
    """Drop the profiles of aggregates, which have an empty latitude or a null id."""
    return profiles.filter("id IS NOT NULL AND latitude IS DISTINCT FROM ''")


def country_dimension(country_list: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich each country with its latest profile's capital location, region and income level."""
    attributes = filter_country_profiles(profiles).select(
        recode("id", PROFILE_TO_TRADE_ISO).alias("iso"),
        "entry_no",
        parse_finite_double("latitude").alias("latitude"),
        parse_finite_double("longitude").alias("longitude"),
        F.expr("world_region.title AS world_region"),
        F.expr("income_level.title AS income_level"),
    )
    latest_profiles = keep_latest_by_key(attributes, ["iso"], "entry_no")
    return (
        clean_countries(country_list)
        .join(latest_profiles, "iso", "left")
        .select("code", "ctry_name", "iso2", *latest_profiles.drop("entry_no").columns)
    )


def countries_to_json(countries: DataFrame) -> DataFrame:
    """Serialize each row of the country dimension as a JSON object, including null fields."""
    fields = F.expr(
        "struct(code, ctry_name AS name, iso2, iso, latitude, longitude, "
        "world_region AS region, income_level)"
    )
    document = F.to_json(fields, {"ignoreNullFields": "false"})
    return countries.select("code", document.alias("document"))


def indicators_by_iso(
    indicator_values: DataFrame,
    profiles: DataFrame,
    country_list: DataFrame,
    first_yr: int = 1996,
    last_yr: int = 2015,
) -> DataFrame:
    """Return yearly indicator values by ISO code for countries that exist throughout the range.

    The series identify countries by name only, so the ISO code is looked up in the profiles.
    """
    active_countries = clean_countries(country_list).filter(
        exists_throughout(first_yr, last_yr)
    )
    iso_lookup = (
        filter_country_profiles(profiles)
        .selectExpr("id AS iso", "ctry_name")
        .join(active_countries, "iso", "left_semi")
        .distinct()
    )
    return (
        indicator_values.withColumn("yr", try_cast_digits("obs_date", "int"))
        .filter(f"length(obs_date) = 4 AND yr BETWEEN {first_yr} AND {last_yr}")
        .join(iso_lookup, "ctry_name")
        .select("series", "iso", "ctry_name", "yr", "obs_value")
    )
