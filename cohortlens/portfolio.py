"""Column names, business constants and placeholder values for the portfolio."""

from datetime import date

# Columns of the accounts table.
CUSTOMER = "cus_cust_id"
CONVERSION_DATE = "fecha_conversao"
LABEL = "grupo_especial"
LIMIT = "ccard_global_limit_amt_lc"
ACCOUNT_KEY = (CUSTOMER, CONVERSION_DATE)

# Cumulative total and instant-payment spend columns, keyed by days since conversion.
SPEND = {0: "tpv_d0", 3: "tpv_d3", 7: "tpv_d7", 14: "tpv_d14", 30: "tpv_d30"}
INSTANT_SPEND = {0: "tpv_pix_d0", 30: "tpv_pix_d30"}

# Total and overdue debt columns (over 6, 15 and 30 days past due), keyed by month on book.
DEBT = {1: "deuda_mob1", 2: "deuda_mob2", 3: "deuda_mob3"}
OVERDUE = {1: "deuda_over6_mob1", 2: "deuda_over15_mob2", 3: "deuda_over30_mob3"}

AMOUNTS = (
    LIMIT,
    *SPEND.values(),
    *INSTANT_SPEND.values(),
    *DEBT.values(),
    *OVERDUE.values(),
)

# Report placeholders for a missing value, rating and policy, respectively.
UNKNOWN = "N/D"
UNRATED = "S/R"
NO_POLICY = "(none)"

# Customer attribute columns and their placeholders for missing values.
ATTRIBUTE_DEFAULTS = {
    "range_bureau": UNKNOWN,
    "rating_tc": UNRATED,
    "flag_app_ativo": UNKNOWN,
    "flag_sellers": UNKNOWN,
    "nise_tag": UNKNOWN,
}
ATTRIBUTES = tuple(ATTRIBUTE_DEFAULTS)

# Columns of the acquisition log, in addition to the customer ID.
LOG_DAY = "data_aquisicao"
LOG_TIME = "dt_congrats"
LOG_CHANNEL = "flag_canal_aquisicao_simp"

# Columns derived for every account.
COHORT = "safra"
SEGMENT = "segmento"
POLICY = "politica"
CHANNEL = "canal"

# The two card segments.
MICRO_CARD = "micro_tc"
FULL_CARD = "tc_full"

# Conversions before this date are excluded from all cohorts.
START_DATE = date(2025, 4, 1)

# Default run date. Jobs never read the system clock.
RUN_DATE = date(2026, 5, 20)

# Utilization threshold (percent of the limit) at which a cardholder counts as a heavy user.
HEAVY_USE_PCT = 80
