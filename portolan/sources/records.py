"""The 35-field schema of a trade report."""

from typing import NamedTuple


class Field(NamedTuple):
    """A report field: its source name in files and payloads, column name and data type."""

    source_name: str
    name: str
    data_type: str


# Listed in the column order of the raw trade files.
FIELDS = (
    Field("AltQuantity", "alt_quantity", "double"),
    Field("CIFValue", "cif_value", "double"),
    Field("FOBValue", "fob_value", "double"),
    Field("GrossWeight", "gross_weight", "double"),
    Field("IsLeaf", "is_leaf", "int"),
    Field("NetWeight", "net_weight", "double"),
    Field("TradeQuantity", "trade_quantity", "double"),
    Field("TradeValue", "trade_value", "bigint"),
    Field("aggrLevel", "aggr_level", "int"),
    Field("cmdCode", "cmd_code", "string"),
    Field("cmdDescE", "cmd_desc", "string"),
    Field("cstCode", "cst_code", "string"),
    Field("cstDesc", "cst_desc", "string"),
    Field("estCode", "est_code", "string"),
    Field("motCode", "mot_code", "string"),
    Field("motDesc", "mot_desc", "string"),
    Field("period", "period_code", "int"),
    Field("periodDesc", "period_desc", "string"),
    Field("pfCode", "pf_code", "string"),
    Field("pt3ISO", "pt_iso", "string"),
    Field("pt3ISO2", "pt_iso2", "string"),
    Field("ptCode", "pt_code", "bigint"),
    Field("ptCode2", "pt_code2", "string"),
    Field("ptTitle", "pt_title", "string"),
    Field("ptTitle2", "pt_title2", "string"),
    Field("qtAltCode", "qt_alt_code", "string"),
    Field("qtAltDesc", "qt_alt_desc", "string"),
    Field("qtCode", "qt_code", "string"),
    Field("qtDesc", "qt_desc", "string"),
    Field("rgCode", "rg_code", "int"),
    Field("rgDesc", "rg_desc", "string"),
    Field("rt3ISO", "rt_iso", "string"),
    Field("rtCode", "rt_code", "bigint"),
    Field("rtTitle", "rt_title", "string"),
    Field("yr", "yr", "int"),
)

FIELD_NAMES = tuple(field.name for field in FIELDS)
RECORD_SCHEMA = ", ".join(f"{field.name} {field.data_type}" for field in FIELDS)

# The 13 fields that describe a flow: reporter, partner, product, time, direction and value.
FLOW_FIELDS = tuple(
    FIELDS[FIELD_NAMES.index(name)]
    for name in (
        "rt_iso rt_code rt_title pt_iso pt_code pt_title aggr_level cmd_code cmd_desc yr "
        "period_code rg_desc trade_value"
    ).split()
)
