"""Business rules for the well dataset: field names, limits, defaults and bands."""

from cistern.functions.bands import Bands
from cistern.functions.text import UNKNOWN

# Stage XML if a feed has at least this many XML records; otherwise fall back to JSON.
MIN_XML_RECORDS = 10

# Source field names used by the well registers, in lookup order.
ALIASES = {
    "well_id": ("WELL_ID", "Well_ID", "well_id"),
    "source_name": ("SOURCENAM", "sourcenam"),
    "source_type": ("SOURCETYP", "sourcetyp"),
    "county": ("COUNTY", "county"),
    "townland": ("TOWNLAND", "townland"),
    "hole_depth": ("HOLEDEPTHM", "holedepthm"),
    "bedrock_depth": ("DTB_M", "dtb_m"),
    "drill_date": ("DRILL_DATE", "drill_date"),
    "well_yield": ("YIELD_M3D", "yield_m3d", "YIELD", "yield"),
    "abstraction_purpose": ("ABSTRACTIO", "abstractio", "ABSTRACTION", "abstraction"),
    "x": ("X", "x", "geometry.x"),
    "y": ("Y", "y", "geometry.y"),
    "location_accuracy": ("LOC_ACC", "loc_acc", "LOCACC", "locacc"),
}

# Candidate raw fields for profiling staged data; the first populated one is used.
PROFILE_FIELDS = ("Well_Type", "WELL_TYPE", "WellType", "TYPE", "County", "COUNTY")

# Valid ranges. Out-of-range values are set to null without rejecting the well.
HOLE_DEPTH_RANGE_M = (0, 5000)
BEDROCK_DEPTH_RANGE_M = (0, 1000)
DRILL_YEAR_RANGE = (1800, 2030)
GRID_X_RANGE_M = (0, 1_000_000)
GRID_Y_RANGE_M = (0, 1_200_000)

# Max lengths in code points: longer free text is truncated; a longer label rejects the document.
TRUNCATION_WIDTHS = {
    "well_id": 100,
    "source_name": 255,
    "townland": 255,
    "abstraction_purpose": 100,
}
LABEL_WIDTHS = {"source_type": 50, "county": 100, "location_accuracy": 50}
CATEGORY_WIDTH = 30

# Mart defaults for missing values. Townland, year and coordinates stay null.
DEFAULTS = {
    "source_name": UNKNOWN,
    "source_type": UNKNOWN,
    "county": UNKNOWN,
    "hole_depth_m": 0,
    "depth_to_bedrock_m": 0,
    "yield_m3_day": 0,
    "yield_category": UNKNOWN,
    "abstraction_purpose": UNKNOWN,
    "location_accuracy": UNKNOWN,
    "data_completeness_score": 0,
    "has_yield_data": False,
    "has_depth_data": False,
    "has_location_data": False,
}

# Points each populated column contributes to the completeness score.
COMPLETENESS_WEIGHTS = {
    "well_id": 15,
    "source_type": 15,
    "county": 15,
    "hole_depth_m": 10,
    "depth_to_bedrock_m": 10,
    "coord_x": 10,
    "coord_y": 10,
    "yield_m3_day": 5,
    "drill_year": 5,
    "townland": 5,
}

# Yield categories stored in the mart. Lower bounds are inclusive.
STORED_YIELD_BANDS = Bands(
    lower_edges=(float("-inf"), 10, 100, 500),
    labels=(
        "Low (<10 m³/day)",
        "Medium (10-100 m³/day)",
        "High (100-500 m³/day)",
        "Very High (500+ m³/day)",
    ),
)

# Bands used for analysis. Upper bounds are inclusive.
DEPTH_BANDS = Bands(
    lower_edges=(0, 30, 60, 100, 200),
    labels=(
        "Shallow (<30m)",
        "Medium (30-60m)",
        "Deep (60-100m)",
        "Very Deep (100-200m)",
        "Ultra Deep (>200m)",
    ),
)
YIELD_BANDS = Bands(
    lower_edges=(0, 10, 50, 100, 500),
    labels=(
        "Very Low (<10)",
        "Low (10-50)",
        "Medium (50-100)",
        "High (100-500)",
        "Very High (>500)",
    ),
)

# Well record columns, in mart schema order.
RECORD_COLUMNS = (
    "well_id",
    "source_name",
    "source_type",
    "county",
    "townland",
    "hole_depth_m",
    "depth_to_bedrock_m",
    "drill_year",
    "yield_m3_day",
    "yield_category",
    "abstraction_purpose",
    "coord_x",
    "coord_y",
    "location_accuracy",
    "data_completeness_score",
    "has_yield_data",
    "has_depth_data",
    "has_location_data",
)
