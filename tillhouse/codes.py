"""Business codes and defaults shared across jobs."""

from datetime import date
from decimal import Decimal

from tillhouse.functions.periods import FiscalPeriod

# The last closed trading day. Jobs take it as ``as_of`` and never read the system clock, so reruns are deterministic.
REPORTING_DAY = date(2026, 10, 31)
REPORTING_YEAR = FiscalPeriod.of(REPORTING_DAY).finyear
REPORTING_MONTH = FiscalPeriod.of(REPORTING_DAY).finmonth

# Reconciliation tolerance: quantity or amount differences up to this value are treated as rounding, not discrepancies.
TOLERANCE = Decimal("0.99")

# The largest company.
HOME_COMPANY = "UAE"

# Companies in the reporting region, and those excluded from its stock reports.
REGION_COMPANIES = ("UAE", "QAT", "BAH", "OMN", "KAT")
NON_REGION_COMPANIES = ("KWT", "JOR", "EGP")

# Item groups of goods that the retailer buys and owns, as codes and as labels.
OWNED_GROUPS = ("N", "I")
OWNED_GROUP_NAMES = ("NORMAL PURCHASE", "PURCHASE FOREIGN")

# Item groups of goods that the retailer orders and prices itself: owned or on consignment.
TRADED_GROUPS = (*OWNED_GROUPS, "C")

# The ``producttype`` of products whose stock is tracked in the ledger.
STOCKED = "0"

# The department with no physical goods.
SERVICES = "SERVICES"

# Values of the ledger's ``purchasetype``.
GOODS_RECEIPT = "Purchase Order"
VENDOR_RETURN = "Return Order"

# Values of the ledger's ``sourcemovement``.
PURCHASE = "Purchase"
SALE = "Sales"
TRANSFER_OUT = "TransferOut"
TRANSFER_IN = "TransferIn"
STOCK_ADJUSTMENT = "StockAdjustment"
ADJUSTMENTS = (STOCK_ADJUSTMENT, "OtherMovement")
