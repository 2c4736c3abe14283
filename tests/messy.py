"""Generate a small synthetic warehouse dataset with a deliberately much higher corruption rate than real data.

Codes have low cardinality and timestamps are coarse-grained, so duplicates, ties and exact boundary values
are common. Only row identity is guaranteed: rows with the same id and store are exact duplicates.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

from stockflow.quality.items import SHEET_PROPERTIES
from tests.tables import Tables

SITES = ["S1", "S1", "S1", "S2", "厂 3", "S4"]
OWNERS = ["O1", "O2"]
ITEMS = ["AB-11", "AB-11", "AB-11", "AB-12", "AB-1", "AB-112", "泵-😀", "A"]
COST_CLASSES = ["Ka", "Kb", "Kc", "Kd"]
ZONES = ["Za", "Zb", "Zc"]
NAMES = ["pump", "Pump", "水泵", "😀", "～"]
ORDER_TYPES = ["out_product", "out_product", "trial_product", "rework"]
QUANTITIES = [10, 10, 10, 10, 12, 12, 9, 11.5, 14, 8, 0.0001, 30, 0, -10, 1000]
TIME_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0.5, 4, 10, 10, 10.000001, 600, 4 * 3600, 4 * 3600 + 0.5)
]
DELAYS = [
    timedelta(hours=hours)
    for hours in (0, 0, 0, 0, 0.1, 5, 24, 24.0001, 700, -0.1, -900)
]
# These dates fall around the cutoff, month ends and the start of daylight saving time.
DAYS = ["2025-12-30", "2025-12-31", "2026-01-01", "2026-01-19", "2026-01-31"]
DAYS += ["2026-02-14", "2026-03-08", "2026-04-13", "2026-04-30", "2026-05-31"]
_NON_NULLABLE_COLUMNS = {
    "posting_id",
    "pick_id",
    "edit_id",
    "store",
    "loaded_at",
    "edited_at",
    "op",
    "side",
}


class _MessyTablesBuilder(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tables: Tables = defaultdict(list)

    def moment(self) -> datetime:
        return datetime.fromisoformat(self.choice(DAYS)) + timedelta(
            hours=self.choice([0, 0, 2, 2.5, 6, 12, 20])
        )

    def batch(self) -> str:
        return "NOBATCH" if self.random() < 0.3 else f"B{self.randrange(30)}"

    def spoil(self, value):
        if self.random() > 0.04:
            return value
        if not isinstance(value, str):
            return None
        return self.choice(
            [
                None,
                None,
                "",
                value.swapcase(),
                f"{value} ",
                f" {value}",
                f"{value}　",
                value[1:],
            ]
        )

    def add(
        self, table: str, duplicate_rate: float = 0.15, id_column: str = "", **row
    ) -> None:
        row = {
            name: (
                value
                if name in _NON_NULLABLE_COLUMNS or name == id_column
                else self.spoil(value)
            )
            for name, value in row.items()
        }
        self.tables[table] += [row] * (2 if self.random() < duplicate_rate else 1)

    def add_document(
        self,
        table: str,
        id_column: str,
        stores: list[str],
        duplicate_rate: float = 0,
        **row,
    ) -> None:
        for store in stores:
            shard_site = (
                self.choice([row["site"]] * 20 + SITES[3:])
                if store == "archive"
                else None
            )
            if self.random() < 0.97:
                self.add(
                    table,
                    duplicate_rate,
                    id_column,
                    **row,
                    store=store,
                    shard_site=shard_site,
                )

    def plant(self) -> None:
        self.tables["sites"] = [
            {"site": site} for site in ("S1", "S2", "S2", "厂 3", "", "S9", None)
        ]
        for owner_code, org_id in zip([*OWNERS, "O1", "O2"], ["G1", "G2", "G2", "G2"]):
            self.add(
                "orgs",
                owner_code=owner_code,
                org_id=org_id,
                org_name=self.choice(NAMES),
                company_code="C",
                company_name=None,
            )
        for cost_class, rate in zip(
            ["Ka", "Ka", "Kb", "Kc", "kb "], [1.234567, None, 0, 0.000001, 7]
        ):
            self.add("rates", cost_class=cost_class, rate=rate)
        for index in (0, 1, 2, 2):
            self.add(
                "teams",
                team_id=f"T{index}",
                team_code=f"TC{self.randrange(3)}",
                team_name=self.choice(NAMES),
            )
            self.add(
                "prod_lines",
                prod_line_id=f"L{index}",
                prod_line_name=self.choice(NAMES[:3]),
            )
        for _ in range(60):
            starts_at = self.moment()
            duration_hours = self.choice([12, 12, 12, 4, 0, -1, 0.0001, 2000, 900_000])
            shift_id = f"SH{self.randrange(45)}"
            team_id = f"T{self.randrange(4)}"
            self.add(
                "shifts",
                shift_id=shift_id,
                team_id=team_id,
                site=self.choice(SITES),
                starts_at=starts_at,
                ends_at=starts_at + timedelta(hours=duration_hours),
            )
        for site, zone_code, owner_code in product(SITES[1:], ZONES, OWNERS):
            zone_org = self.choice([site] * 5 + ["S2"])
            ng_flag = self.choice("001")
            self.add(
                "zones",
                zone_org=zone_org,
                site=site,
                zone_code=zone_code,
                owner_code=owner_code,
                ng_flag=ng_flag,
            )

    def items(self) -> None:
        for site, item_code, org_index in product(SITES[2:], ITEMS[1:], (1, 2)):
            item_id = f"M{self.randrange(150)}"
            self.add(
                "site_items",
                site=site,
                item_code=item_code,
                owner_code=f"O{org_index}",
                item_name=self.choice(NAMES),
            )
            self.add(
                "materials",
                item_id=item_id,
                site=site,
                org_id=f"G{org_index}",
                item_code=item_code,
                item_type=self.choice(["FG"] * 5 + ["RM"]),
            )
            for prop_name in self.choices([*SHEET_PROPERTIES.values(), "other"], k=6):
                self.add(
                    "item_props",
                    item_id=item_id,
                    prop_name=prop_name,
                    prop_value=self.choice(COST_CLASSES),
                )

    def plans(self) -> None:
        for index in range(30):
            self.add(
                "work_orders",
                work_order=f"W{index % 24}",
                valid_flag=self.choice("1110"),
                prod_line_id=f"L{self.randrange(4)}",
            )
        batch_keys = [("NOBATCH", "W0"), ("NOBATCH", "W1"), ("W2", "B2")]
        batch_keys += [
            (f"B{self.randrange(36)}", f"W{self.randrange(40)}") for _ in range(45)
        ]
        for batch, work_order in batch_keys[:40] + self.sample(batch_keys, 6):
            self.add(
                "batches",
                batch=batch,
                work_order=work_order,
                order_type=self.choice(ORDER_TYPES),
                plan_start=self.moment(),
            )
        for edit_id in self.sample(range(1000), 160):
            batch, work_order = (
                batch_keys[0] if self.random() < 0.33 else self.choice(batch_keys)
            )
            change = {
                "op": self.choice(["upsert", "upsert", "delete"]),
                "side": self.choice(["plant", "office"]),
            }
            plan = {
                "order_type": self.choice(ORDER_TYPES[:3]),
                "plan_start": datetime.fromisoformat(self.choice(DAYS[1:3])),
            }
            self.add(
                "batch_edits",
                edit_id=edit_id,
                batch=batch,
                work_order=work_order,
                **change,
                **plan,
                edited_at=self.moment(),
                loaded_at=self.moment(),
            )

    def document(self) -> tuple[str, list[str], datetime]:
        return (
            self.choice(SITES),
            self.choice([["live"], ["live"], ["archive"], ["live", "archive"]]),
            self.moment(),
        )

    def receipt(self, doc_index: int) -> None:
        site, stores, event_time = self.document()
        header = {"header_id": f"RH{doc_index}", "site": site}
        doc_type = self.choice(["WGRK", "WGRK", "WGRK", "CJ_RK_OTHER", "BUY_IN"])
        self.add_document(
            "receipt_headers",
            "header_id",
            stores,
            **header,
            doc_type=doc_type,
            created_at=event_time,
        )
        # The two line ids differ only in case, so they collide under case-insensitive matching.
        for line_index, line_id in enumerate([f"RL{doc_index}", f"rl{doc_index}"]):
            line = {"line_id": line_id, "owner_code": self.choice(OWNERS)}
            self.add_document(
                "receipt_lines", "line_id", stores, **header, **line, batch=self.batch()
            )
            item_fields = {
                "item_code": self.choice(ITEMS),
                "zone_code": self.choice(ZONES),
                "shift_id": f"SH{self.randrange(50)}",
            }
            for scan_index in self.sample(
                range(100), 90 if doc_index == 0 else self.randrange(6)
            ):
                event_time += self.choice(TIME_GAPS)
                posting = {
                    "posting_id": doc_index * 1000 + line_index * 100 + scan_index,
                    "qty": self.choice(QUANTITIES),
                }
                timestamps = {
                    "posted_at": event_time,
                    "loaded_at": event_time + self.choice(DELAYS),
                }
                owner = {"owner_code": self.choice([line["owner_code"]] * 5 + OWNERS)}
                self.add_document(
                    "receipt_postings",
                    "",
                    stores,
                    0.1,
                    site=site,
                    **line | owner,
                    **item_fields,
                    **posting,
                    **timestamps,
                )

    def dispatch(self, doc_index: int) -> None:
        site, stores, created_at = self.document()
        header = {"header_id": f"DH{doc_index}", "site": site, "created_at": created_at}
        doc_type = self.choice(["WGTH"] * 4 + ["SALE_OUT"])
        shift_id = f"SH{self.randrange(50)}"
        self.add_document(
            "dispatch_headers",
            "header_id",
            stores,
            **header,
            doc_type=doc_type,
            shift_id=shift_id,
        )
        item_fields = {
            "batch": self.batch(),
            "item_code": self.choice(ITEMS),
            "owner_code": self.choice(OWNERS),
        }
        request_fields = {
            "qty": self.choice([10, 20, 22]),
            "zone_code": self.choice([None, "Za"]),
        }
        self.add_document(
            "dispatch_lines",
            "line_id",
            stores,
            **header,
            line_id=f"DL{doc_index}",
            **item_fields,
            **request_fields,
        )
        self.add_document(
            "lots",
            "lot",
            stores,
            lot=f"LT{doc_index}",
            site=site,
            zone_code=self.choice(ZONES),
            owner_code=self.choice(OWNERS),
        )
        for pick_index in range(self.randrange(5)):
            picked_at = created_at + timedelta(
                hours=self.choice([0, 0, 0.5003, 6, 24, 24.0001, -1])
            )
            pick = {
                "pick_id": doc_index * 1000 + pick_index,
                "line_id": f"DL{doc_index}",
                "qty": self.choice(QUANTITIES),
            }
            lot = f"LT{doc_index - self.choice([0] * 7 + [1])}"
            timestamps = {
                "picked_at": picked_at,
                "loaded_at": picked_at + self.choice(DELAYS),
            }
            self.add_document(
                "picks", "", stores, 0.1, site=site, lot=lot, **pick, **timestamps
            )


def generate_messy_tables(seed: int) -> Tables:
    builder = _MessyTablesBuilder(seed)
    builder.plant()
    builder.items()
    builder.plans()
    for doc_index in range(120):
        builder.receipt(doc_index)
        builder.dispatch(doc_index)
    return builder.tables
