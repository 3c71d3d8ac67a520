"""Domain constants: code lists, units, rates, emission factors and data quality thresholds."""

# Filing codes retained by cleaning. All others are inventory, transfer or injection records.
PRODUCTS = ("OIL", "GAS", "WATER", "COND")
ACTIVITIES = ("PROD", "SHUTIN", "FUEL", "VENT", "FLARE")
MARKETED_PRODUCTS = ("OIL", "GAS", "COND")

# Barrels of oil equivalent per reported unit: a m³ of liquid, or a thousand m³ of gas.
BOE_PER_UNIT = {"OIL": 6.29, "GAS": 5.885, "WATER": 0.0, "COND": 6.29}

# Energy in one boe of gas, which is priced per gigajoule.
GJ_PER_BOE = 6.34

# Lengths of the two id types that a filing line can reference.
WELL_ID_LENGTH = 16
FACILITY_ID_LENGTH = 7

# Reporting window length and publication lag, in months.
WINDOW_MONTHS = 24
PUBLICATION_LAG_MONTHS = 2

# Fallback region for records with no match in the well register.
UNREGISTERED_REGION = "Puits hors référentiel AER"

# Region or product label for a report's total rows.
TOTAL_LABEL = "ALL"

# Land grid: townships six miles square, counted north from 49° and west from each meridian.
GRID_BASE_LATITUDE = 49.0
TOWNSHIP_MILES = 6.0
MILES_PER_DEGREE_LATITUDE = 69.0857
MILES_PER_DEGREE_LONGITUDE_AT_EQUATOR = 69.172
MERIDIAN_LONGITUDE = {
    "W2": -102.0,
    "W3": -106.0,
    "W4": -110.0,
    "W5": -114.0,
    "W6": -118.0,
}
MERIDIAN_AREA = {
    "W2": "Est (W2)",
    "W3": "Est (W3)",
    "W4": "Plaines (W4)",
    "W5": "Contreforts (W5)",
    "W6": "Nord-Ouest (W6)",
}
UNKNOWN_AREA = "Inconnu"

# Southernmost township of each region; Peace River's applies west of the fifth meridian.
PEACE_RIVER_FIRST_TOWNSHIP = 78
NORTH_FIRST_TOWNSHIP = 56
CENTRAL_FIRST_TOWNSHIP = 31

# Bounding box of the basin, and the earliest valid spud date.
LATITUDE_BAND = (48.9, 60.1)
LONGITUDE_BAND = (-120.2, -109.8)
EARLIEST_SPUD_DATE = "1900-01-01"

# Mapping from the register's operating modes to reported well statuses.
NOT_AVAILABLE = "N/A"
STATUS_BY_MODE = {
    "FLOW": "ACTIVE",
    "PUMP": "ACTIVE",
    "GASLFT": "ACTIVE",
    "SUSP": "SUSPENDED",
    "ABD": "ABANDONED",
    "ABZONE": "ABANDONED",
    "ABRENT": "ABANDONED",
    "ABDWHP": "ABANDONED",
    "J&A": "ABANDONED",
    NOT_AVAILABLE: None,
}

# Default drilling (forage) and maintenance rates in CAD per boe, used when a well has no specific rates.
DEFAULT_RATES = {
    "forage": {"OIL": 15.0, "GAS": 4.5, "COND": 15.0},
    "maintenance": {"OIL": 5.0, "GAS": 1.5, "COND": 5.0},
}

# Cost multipliers for winter operation, unplanned downtime, and capex on recently drilled wells.
WINTER_MONTHS = (1, 2, 3)
WINTER_SURCHARGE = 1.15
INCIDENT_SURCHARGE = 2.0
YOUNG_WELL_UPLIFT = 2.5
YOUNG_WELL_YEARS = 3
DAYS_PER_YEAR = 365.25
CURRENCY = "CAD"

# Emission factors in kg per m³ of gas. Vented gas is 1% CO2 and 80% methane by volume, at
# densities of 1.8393 and 0.6784 kg per m³; flare combustion efficiency is 98%.
CO2_KG_PER_M3 = {"FUEL": 1.916, "VENT": 0.01 * 1.8393, "FLARE": 0.98 * 1.916}
CH4_KG_PER_M3 = {"FUEL": 0.000037, "VENT": 0.80 * 0.6784, "FLARE": 0.02 * 0.80 * 0.6784}
EMITTING_ACTIVITIES = tuple(CO2_KG_PER_M3)
METHANE_WARMING_POTENTIAL = 28
EMISSION_SCOPE = "Scope1"

# Carbon intensity target, in tonnes of CO2 per boe.
INTENSITY_TARGET = 0.040

# Fixed heavy-to-light crude differential assumed by simplified price models, in USD per barrel.
FIXED_DIFFERENTIAL_USD = 17.50

# Search radius for offset wells, and the Earth's mean radius for great-circle distances.
OFFSET_RADIUS_KM = 3.0
EARTH_RADIUS_KM = 6371

# Regions that each report role can access; None means unrestricted.
ROLE_REGIONS = {"Nord": ("Nord",), "Sud": ("Sud",), "Admin": None}

# Thresholds for the data quality checks. Ranges are inclusive.
# The expected ratios deliberately duplicate BOE_PER_UNIT so that the check can catch an error in it.
EXPECTED_BOE_RATIOS = {"OIL": 6.29, "GAS": 5.885, "COND": 6.29}
BOE_FACTOR_TOLERANCE = 0.01
UNIT_COST_BAND = (2.0, 60.0)
PRODUCT_OPEX_BANDS = {"OIL": (15.0, 30.0), "GAS": (4.0, 10.0), "COND": (15.0, 30.0)}
CARBON_INTENSITY_BAND = (0.005, 0.080)
CO2E_RATIO_BAND = (1.0, 1.5)
DIFFERENTIAL_BAND = (0.0, 45.0)
EXCHANGE_RATE_BAND = (1.20, 1.50)
GAS_PRICE_BAND = (0.0, 25.0)
MAX_CARRIED_GAS_MONTHS = 3
MAX_UNREGISTERED_CO2_SHARE = 0.10
MAX_IDLE_WELL_CO2E_SHARE = 0.01
MIN_CONSERVED_CO2E_SHARE = 0.95
MIN_KEY_COVERAGE_PCT = 70
