"""Business rules and audit values that a deployment can override."""

from dataclasses import dataclass
from datetime import date, datetime

LIVE = "live"
ARCHIVE = "archive"
RECEIPT = "receipt"
RETURN = "return"

ARCHIVE_YEAR = 2025

# Ad hoc reports use a fixed timestamp so that their output is deterministic.
REPORT_TIME = datetime(2026, 8, 1)


@dataclass(frozen=True)
class InboundRules:
    """Rules that define which plans, documents and items count as finished-goods output.

    `cutoff` is the earliest plan date to recompute. The other defaults are the codes used by the
    warehouse and production source systems.
    """

    cutoff: date = date(2026, 1, 1)
    order_types: tuple[str, ...] = ("out_product", "trial_product")
    receipt_types: tuple[str, ...] = ("CJ_RK_OTHER", "WGRK")
    return_type: str = "WGTH"
    item_type: str = "FG"
    cost_property: str = "费用系数"
    process_property: str = "工艺分类"
    good_flag: str = "0"
    reject_flag: str = "1"
    valid_flag: str = "1"
    trial_type: str = "trial_product"
    rework_type: str = "rework"
    placeholder_batch: str = "NOBATCH"

    def __post_init__(self) -> None:
        # Stored rows are overwritten at day granularity, so an intraday cutoff would duplicate or drop rows.
        if isinstance(self.cutoff, datetime):
            raise TypeError("cutoff must be a date, not a datetime")


@dataclass(frozen=True)
class Audit:
    """Audit metadata: the user and tenant written to summary rows, and the job name used in the run log."""

    user: str = "rbac_user_superuser"
    tenant: str = "root"
    job_name: str = "daily_lm_st_product_inbound_event"


DEFAULT_RULES = InboundRules()
DEFAULT_AUDIT = Audit()
