"""Column names and types of the canonical incident records.

The attack export is a wide file (over a hundred fields).  Studies never read
it by position: the loader selects source fields by header name through a
mapping ``canonical name -> export header`` and casts them to fixed types.
"""

from __future__ import annotations

# Default mapping of the canonical incident columns to the export's headers.
EXPORT_MAPPING: dict[str, str] = {
    "incident_id": "eventid",
    "year": "iyear",
    "country": "country_txt",
    "city": "city",
    "group_name": "gname",
    "weapon_type": "weaptype1_txt",
    "target_type": "targtype1_txt",
    "killed": "nkill",
    "wounded": "nwound",
}

# Types of the canonical columns; every column is nullable.
CANONICAL_TYPES: dict[str, str] = {
    "incident_id": "bigint",
    "year": "int",
    "country": "string",
    "city": "string",
    "group_name": "string",
    "weapon_type": "string",
    "target_type": "string",
    "killed": "bigint",
    "wounded": "bigint",
}

# Further export fields used by the wider studies (seasonality, attack types,
# coordinates, co-perpetrators, entry dates), with their canonical names.
EXTRA_MAPPING: dict[str, str] = {
    "month": "imonth",
    "day": "iday",
    "country_code": "country",
    "region": "region_txt",
    "latitude": "latitude",
    "longitude": "longitude",
    "related": "related",
    "success": "success",
    "suicide": "suicide",
    "attack_type": "attacktype1_txt",
    "group_name2": "gname2",
    "property": "property",
    "property_value": "propvalue",
    "entered_at": "entered_at",
    "extended": "extended",
    "hostage": "ishostkid",
    "target_nationality": "natlty1_txt",
    "attribution_uncertain": "guncertain1",
    "perpetrators": "nperps",
}

EXTRA_TYPES: dict[str, str] = {
    "month": "int",
    "day": "int",
    "country_code": "bigint",
    "region": "string",
    "latitude": "double",
    "longitude": "double",
    "related": "string",
    "success": "int",
    "suicide": "int",
    "attack_type": "string",
    "group_name2": "string",
    "property": "int",
    "property_value": "double",
    "entered_at": "timestamp_ntz",
    "extended": "int",
    "hostage": "int",
    "target_nationality": "string",
    "attribution_uncertain": "int",
    "perpetrators": "double",
}

FULL_MAPPING: dict[str, str] = {**EXPORT_MAPPING, **EXTRA_MAPPING}
FULL_TYPES: dict[str, str] = {**CANONICAL_TYPES, **EXTRA_TYPES}

# Field names of the export in file order (the record columns; a later
# release's change rows carry the same fields after their own four).
EXPORT_COLUMNS: tuple[str, ...] = (
    "eventid", "iyear", "imonth", "iday", "approxdate", "extended", "country",
    "country_txt", "region", "region_txt", "provstate", "city", "latitude", "longitude",
    "specificity", "summary", "multiple", "related", "success", "suicide",
    "attacktype1_txt", "targtype1_txt", "target1", "natlty1_txt", "gname", "gname2",
    "guncertain1", "motive", "nperps", "weaptype1_txt", "weapsubtype1_txt", "weapdetail",
    "nkill", "nkillter", "nwound", "property", "propvalue", "ishostkid", "dbsource",
    "scite1", "entered_at",
)

# Types of the export's non-text fields, for converting the delimited export
# once into a typed columnar copy; every other field is text.
EXPORT_FIELD_TYPES: dict[str, str] = {
    "eventid": "bigint",
    "iyear": "int",
    "imonth": "int",
    "iday": "int",
    "extended": "int",
    "country": "bigint",
    "region": "bigint",
    "latitude": "double",
    "longitude": "double",
    "specificity": "int",
    "multiple": "int",
    "success": "int",
    "suicide": "int",
    "guncertain1": "int",
    "nperps": "double",
    "nkill": "double",
    "nkillter": "double",
    "nwound": "double",
    "property": "int",
    "propvalue": "double",
    "ishostkid": "int",
    "entered_at": "timestamp_ntz",
}

# Table names of a source folder: the export, a later release's change
# extract, and the country reference.
ATTACKS = "attacks"
UPDATES = "attack_updates"
COUNTRIES = "countries"
