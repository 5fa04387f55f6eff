"""Build the dashboard tables for all country and product selections at once.

The dashboard selects countries and products by name, so names are the grouping keys here; null
names form their own group.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.labels import NEW_ADVANTAGE, NEW_EXPORT, TARGETS
from portolan.operators.ordering import cut_points, with_position, with_running_totals
from portolan.operators.together import run_concurrently
from portolan.sources.scratch import materialize

FEW_PRODUCTS_THRESHOLD = 20

# Dashboard text as (condition, template) pairs; the first match is used. %1$s is the name and
# %2$s the number of forecasts.
_IS_NEW_EXPORT = f"target_no = {NEW_EXPORT}"
_IS_NEW_ADVANTAGE = f"target_no = {NEW_ADVANTAGE}"
_ADVANTAGE_HINT = " Try predicting comparative advantage."
COUNTRY_TITLES = (
    (_IS_NEW_EXPORT, "Products %1$s may start exporting"),
    ("true", "Products where %1$s may develop comparative advantage"),
)
COUNTRY_NOTES = (
    (
        _IS_NEW_ADVANTAGE,
        "There are %2$s products where %1$s may develop comparative advantage.",
    ),
    (
        "forecasts = 0",
        "%1$s already exports all the products in the database." + _ADVANTAGE_HINT,
    ),
    (
        "forecasts = 1",
        "There is only 1 product %1$s has not exported." + _ADVANTAGE_HINT,
    ),
    (
        f"forecasts < {FEW_PRODUCTS_THRESHOLD}",
        "There are only %2$s products %1$s has not exported." + _ADVANTAGE_HINT,
    ),
    ("true", "There are %2$s products %1$s has not exported."),
)
PRODUCT_TITLES = (
    (_IS_NEW_EXPORT, "Countries likely to start exporting %1$s"),
    ("true", "Countries likely to develop comparative advantage in %1$s"),
)
PRODUCT_NOTES = (
    (f"{_IS_NEW_EXPORT} AND forecasts = 1", "Only 1 country has not exported %1$s."),
    (_IS_NEW_EXPORT, "%2$s countries have not exported %1$s."),
    ("forecasts = 1", "1 country may develop comparative advantage in %1$s"),
    ("true", "%2$s countries may develop comparative advantage in %1$s"),
)


def filter_forecasts(
    forecasts: DataFrame, target_no: int, **filters: str | int
) -> DataFrame:
    """Filter forecasts by target and column values, e.g. ``ctry_name``, ``origin`` or ``cmd_name``.

    The result feeds the table and the map, and is sorted by descending probability.
    """
    filtered = forecasts.filter(forecasts.target_no == target_no)
    for column, value in filters.items():
        filtered = filtered.filter(filtered[column] == value)
    return filtered.orderBy(F.desc("proba_pred"), "origin", "cmd")


def rank_forecasts(forecasts: DataFrame) -> DataFrame:
    """Rank each forecast within its country and within its product; ties share a rank."""
    group_keys = {
        "country": ["ctry_name", "target_no"],
        "product": ["cmd_name", "target_no"],
    }
    tasks = (
        partial(cut_points, forecasts, keys, "proba_pred")
        for keys in group_keys.values()
    )
    boundaries = dict(zip(group_keys, run_concurrently(forecasts.sparkSession, *tasks)))
    ranked = forecasts.select(
        "target_no", "origin", "cmd", "ctry_name", "cmd_name", "name_1dg", "proba_pred"
    )
    for kind, keys in group_keys.items():
        with_counts = with_running_totals(
            ranked, keys, "proba_pred", {"rows": "1"}, boundaries[kind], descending=True
        )
        ranked = with_counts.selectExpr(
            *ranked.columns,
            f"rows_before + 1 AS place_in_{kind}",
            f"rows_total AS {kind}_rows",
        )
    return ranked


def build_treemap_tiles(forecasts: DataFrame) -> DataFrame:
    """Compute each tile's ``size`` and its ``share`` of the country or product treemap."""
    base_sizes = forecasts.groupBy("target_no", "ctry_name", "name_1dg", "cmd_name")
    base_sizes = materialize(base_sizes.agg(F.expr("sum(proba_pred) AS size")))

    def aggregate_tiles(kind: str, *group_cols: str) -> DataFrame:
        sizes = base_sizes.groupBy("target_no", *group_cols).agg(
            F.expr("sum(size) AS size")
        )
        return sizes.selectExpr(
            "*", f"'{kind}' AS kind", "struct(target_no, ctry_name) AS country"
        )

    def union_all(*dfs: DataFrame) -> DataFrame:
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    # Tiles per country are unbounded, so join the totals; a product has only one tile per country.
    country_tiles = union_all(
        aggregate_tiles("country_category", "ctry_name", "name_1dg"),
        aggregate_tiles("country_product", "ctry_name", "name_1dg", "cmd_name"),
    ).join(
        aggregate_tiles("country", "ctry_name").selectExpr("country", "size AS total"),
        "country",
        "left",
    )
    product_tiles = aggregate_tiles(
        "product_country", "cmd_name", "ctry_name"
    ).selectExpr("*", "sum(size) OVER (PARTITION BY target_no, cmd_name) AS total")
    tile_keys = ["target_no", "kind", "ctry_name", "name_1dg", "cmd_name"]
    share_expr = "try_divide(size, total) AS share"
    return union_all(country_tiles, product_tiles).selectExpr(
        *tile_keys, "size", share_expr
    )


def build_country_notes(forecasts: DataFrame) -> DataFrame:
    """Build the ``title`` and forecast count ``note`` for each country and target."""
    return _build_notes(forecasts, "ctry_name", COUNTRY_TITLES, COUNTRY_NOTES)


def build_product_notes(forecasts: DataFrame) -> DataFrame:
    """Build the ``title`` and forecast count ``note`` for each product and target."""
    return _build_notes(forecasts, "cmd_name", PRODUCT_TITLES, PRODUCT_NOTES)


def build_menu_options(forecasts: DataFrame) -> DataFrame:
    """List country and product names with their sort index, lowest ``code`` and code count."""

    def build_entries(menu: str, name_col: str, code_col: str) -> DataFrame:
        return (
            forecasts.dropna(subset=[name_col])
            .groupBy(F.lit(menu).alias("menu"), F.col(name_col).alias("entry"))
            .agg(
                F.expr(f"string(min({code_col})) AS code"),
                F.expr(f"count(DISTINCT {code_col}) AS codes"),
            )
        )

    options = build_entries("country", "ctry_name", "origin").union(
        build_entries("product", "cmd_name", "cmd")
    )
    boundaries = cut_points(options, ["menu"], "entry")
    indexed = with_position(options, ["menu"], "entry", "list_index", boundaries)
    return indexed.select("menu", "entry", "list_index", "code", "codes")


def _build_notes(
    forecasts: DataFrame, name_col: str, titles: tuple, notes: tuple
) -> DataFrame:
    counts_expr = ", ".join(
        f"struct({target}, count_if(target_no = {target}))" for target in TARGETS
    )

    def to_case_expr(rules: tuple) -> str:
        cases = (
            f"WHEN {condition} THEN printf('{template}', {name_col}, forecasts)"
            for condition, template in rules
        )
        return f"CASE {' '.join(cases)} END"

    return (
        forecasts.dropna(subset=[name_col])
        .groupBy(name_col)
        .agg(F.expr(f"array({counts_expr}) AS counts"))
        .selectExpr(name_col, "inline(counts) AS (target_no, forecasts)")
        .selectExpr(
            "target_no",
            name_col,
            "forecasts",
            f"{to_case_expr(titles)} AS title",
            f"{to_case_expr(notes)} AS note",
        )
    )
