"""The product hierarchy: chapters (2 digits), headings (4 digits) and product lines (6 digits)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.codes import validate_code_level, section_name
from portolan.functions.text import try_cast_digits, is_digits, strip_code_prefix

PRODUCT_SCHEMA = (
    "code bigint, cmd_name string, code_2dg int, name_2dg string, name_1dg string"
)


def parse_numeric_codes(codes: DataFrame, chapters: DataFrame) -> DataFrame:
    """Return every numeric ``id`` in the classification with its ``code_level`` and ``cmd_name``.

    An odd-length id has lost its leading zero and belongs to the next even level.
    """
    entries = codes.unionByName(chapters.join(codes, "id", "left_anti"))
    return entries.filter(is_digits("id", 1, 6)).select(
        "id",
        F.expr("length(id) + length(id) % 2 AS code_level"),
        strip_code_prefix("title").alias("cmd_name"),
    )


def product_codes_at_level(codes: DataFrame, code_level: int = 6) -> DataFrame:
    """Keep entries whose id has exactly ``code_level`` digits and add it as a numeric ``code``."""
    validate_code_level(code_level)
    products = codes.filter(is_digits("id", code_level, code_level))
    return products.withColumn("code", try_cast_digits("id", "bigint"))


def product_dimension(
    codes: DataFrame, chapters: DataFrame, code_level: int = 6
) -> DataFrame:
    """Build the product dimension for one code level, with name, chapter and section.

    The chapter is resolved by following ``parent`` up the hierarchy, not by truncating the code.
    """
    products = product_codes_at_level(
        chapters if code_level == 2 else codes, code_level
    ).select(
        "code",
        strip_code_prefix("title").alias("cmd_name"),
        F.col("id" if code_level == 2 else "parent").alias("ancestor"),
    )
    if code_level == 6:
        headings = codes.selectExpr("id AS ancestor", "parent")
        products = products.join(headings, "ancestor", "left").selectExpr(
            "code", "cmd_name", "parent AS ancestor"
        )
    chapter_names = chapters.select(
        F.expr("id AS chapter"), strip_code_prefix("title").alias("name_2dg")
    )
    return (
        products.withColumn(
            "chapter", F.when(is_digits("ancestor", 2, 2), F.col("ancestor"))
        )
        .join(chapter_names, "chapter", "left")
        .select(
            "code",
            "cmd_name",
            try_cast_digits("chapter", "int").alias("code_2dg"),
            "name_2dg",
        )
        .withColumn("name_1dg", section_name("code_2dg"))
    )
