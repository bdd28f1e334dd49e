"""The columns of the publisher's documents: our name, its header and the type of each."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace
from importlib.resources.abc import Traversable
from pathlib import Path

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class Field:
    """One column. A `wrapped` one is an identifier that arrives as `="00123"`."""

    name: str
    header: str
    type: str = "string"
    wrapped: bool = False
    other_spellings: tuple[str, ...] = ()

    @property
    def all_headers(self) -> list[str]:
        return [self.header, *self.other_spellings]


@dataclass(frozen=True)
class Layout:
    """The fields of one kind of document, in the order the publisher writes them."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> dict[str, str]:
        return {field.name: field.header for field in self.fields}

    @property
    def identifiers(self) -> list[str]:
        return [field.name for field in self.fields if field.wrapped]

    @property
    def dates(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "date"]

    @property
    def numbers(self) -> list[str]:
        return [
            field.name for field in self.fields if field.type not in ("string", "date")
        ]

    @property
    def uncleaned_schema(self) -> str:
        """DDL of rows that were read but not cleaned, whose dates are still text."""
        return ", ".join(
            f"{field.name} {'string' if field.type == 'date' else field.type}"
            for field in self.fields
        )

    def under(self, header_map: Layout) -> Layout:
        """This layout with the headers that `header_map` gives to some of its columns."""
        fields = {field.name: field for field in self.fields}
        for new in header_map.fields:
            old = fields.get(new.name)
            if old is None or (old.type, old.wrapped) != (new.type, new.wrapped):
                raise ValueError(f"the export has no column {new.name!r} of that type")
            fields[new.name] = new
        return replace(self, fields=tuple(fields.values()))


def load_header_map(path: Path | Traversable) -> Layout:
    """Read a JSON list whose entries have a `column`, its `type` and the `headers` it may bear."""
    types = {
        "text": "string",
        "id": "string",
        "integer": "int",
        "decimal": AMOUNT_TYPE,
        "date": "date",
    }
    fields: dict[str, Field] = {}
    for entry in json.loads(path.read_text(encoding="utf-8")):
        match entry:
            case {
                "column": str(name),
                "type": str(kind),
                "headers": [first, *others],
            } if (
                kind in types
                and re.fullmatch("[a-z][a-z0-9_]*", name)
                and name not in fields
            ):
                fields[name] = Field(
                    name, first, types[kind], kind == "id", tuple(others)
                )
            case _:
                raise ValueError(
                    f"{entry} needs a lower-case column name of its own, a list of headers and one "
                    f"of the types {', '.join(types)}"
                )
    return Layout(tuple(fields.values()))


# Headers are spelt exactly as the publisher spells them, "SuperSructure" included.
BUILDING_EXPORT_LAYOUT = Layout(
    (
        Field("member_id", "MemberID", wrapped=True),
        Field("site_id", "Campus_Site", wrapped=True),
        Field("building_id", "BldgID", wrapped=True),
        Field("asset_id", "Asset_Unique_Id"),
        Field("building_name", "BldgName"),
        Field("inspected_on", "DateofInspection", "date"),
        Field("scope", "ScopeofService"),
        Field("year_built", "YearBuilt", "int"),
        Field("entry_alarm", "EntryAlarm"),
        Field("manual_fire_alarm", "ManualFireAlarm"),
        Field("auto_fire_alarm", "AutoFireAlarm"),
        Field("sprinkler", "AutoSprinkler"),
        Field("protection_class", "ProtectionClass", "int"),
        Field("iso_class", "ISOClass"),
        Field("wall_type", "ExteriorWallType"),
        Field("heating", "Heating"),
        Field("cooling", "Cooling"),
        Field("roof_material", "RoofMaterial"),
        Field("roof_pitch", "RoofPitch"),
        Field("address1", "BuildingAddress1"),
        Field("city", "BuildingCity"),
        Field("state", "BuildingState"),
        Field("zip", "BuildingZip"),
        Field("latitude", "Latitude_Dg"),
        Field("longitude", "Longitude_Dg"),
        Field("building_value", "BuildingCostofReproductionNew", AMOUNT_TYPE),
        Field("contents_value", "ContentsCostofReproductionNew", AMOUNT_TYPE),
        Field(
            "land_improvement_value",
            "LandImprovementsCostofReproductionNew",
            AMOUNT_TYPE,
        ),
        Field("sqft_above", "SquareFootageSuperSructure", AMOUNT_TYPE),
        Field("sqft_below", "SquareFootageSubStructure", AMOUNT_TYPE),
        Field("region_code", "ESC_Region_Code"),
        Field("roof_age", "Roof_Age"),
        Field("group_id", "GroupID"),
        Field("contract_id", "ContractID"),
        Field("contract_name", "ContractName"),
        Field("address_id", "Address_ID"),
        Field("member_name", "MemberName"),
        Field("site_name", "SiteName"),
        Field("address2", "Address2"),
        Field("occupancy", "Occupancy"),
        Field("stories", "Stories"),
        Field("frame_type", "FrameType"),
        Field("foundation", "Foundation"),
        Field("floor_finish", "FloorFinish"),
        Field("ceiling_finish", "CeilingFinish"),
        Field("inner_walls", "InnerWalls"),
        Field("electrical", "Electrical"),
        Field("plumbing", "Plumbing"),
        Field("elevators", "Elevators"),
        Field("flood_zone", "FloodZone"),
        Field("upkeep", "Upkeep"),
        Field("ownership", "Ownership"),
        Field("vacant", "Vacant"),
        Field("year_renovated", "YearRenovated"),
        Field("appraiser_code", "AppraiserCode"),
        Field("valuation_basis", "ValuationBasis"),
        Field("remarks", "Remarks"),
    )
)

VEHICLE_EXPORT_LAYOUT = Layout(
    (
        Field("vehicle_id", "Vehicle ID"),
        Field("member_id", "Member ID", wrapped=True),
        Field("vin", "VIN", wrapped=True),
        Field("site_id", "Site ID", wrapped=True),
        Field("description", "Description"),
        Field("vehicle_type", "Vehicle_Type"),
        Field("model_year", "Year", "int"),
        Field("acquired_on", "Date Acquired", "date"),
        Field("make", "Make"),
        Field("model", "Model"),
        Field("purchase_price", "Purchase Price", AMOUNT_TYPE),
        Field("remarks", "Remarks"),
    )
)

SUMMARY_TABLE_LAYOUT = Layout(
    (
        Field("total_count", "Total Count", "bigint"),
        Field("total_bldg_value", "Total Bldg Value", TOTAL_TYPE),
        Field("total_content_value", "Total Content Value", TOTAL_TYPE),
        Field("total_li_value", "Total LI Value", TOTAL_TYPE),
        Field("total_insurable_value", "Total Insurable Value", TOTAL_TYPE),
        Field("total_sq_ft", "Total Sq.Ft.", TOTAL_TYPE),
    )
)

ALARM_COLUMNS = ("entry_alarm", "manual_fire_alarm", "auto_fire_alarm", "sprinkler")
VALUE_COLUMNS = ("building_value", "contents_value", "land_improvement_value")
AREA_COLUMNS = ("sqft_above", "sqft_below")
LOCATION_COLUMNS = ("member_id", "site_id", "building_id")

# Where rows keep their export's other cells, if asked to: a JSON object from header to text.
UNDECLARED_COLUMN = "undeclared"

# Keys of a download, a member and a site within one run.
DOWNLOAD_KEY = ("as_of", "download_id")
MEMBER_KEY = ("as_of", "member_id")
SITE_KEY = (*MEMBER_KEY, "site_id")

# File order within a run, for archived rows and for rows freshly read from exports.
ARCHIVE_ORDER = ("row_id",)
EXPORT_ORDER = ("download_id", "src_row")
