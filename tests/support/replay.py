"""Row-by-row reference implementations of the ledger calculations, using exact fractions, to validate Spark jobs."""

from collections import defaultdict, deque
from datetime import date
from fractions import Fraction

import pyarrow.parquet as pq


def load_ledgers(
    folder: str, end_date: date = date.max, transfers: bool = True
) -> dict[tuple, list[dict]]:
    """Load deduplicated ledger records, grouped by company and product and sorted by date and record ID."""
    records = {
        row["recid"]: row
        for row in pq.read_table(f"{folder}/factinventory.parquet").to_pylist()
    }
    by_product = defaultdict(list)
    for row in sorted(
        records.values(), key=lambda row: (row["transdate"], row["recid"])
    ):
        is_included = transfers or row["sourcemovement"] not in (
            "TransferIn",
            "TransferOut",
        )
        if (
            is_included
            and row["productkey"] is not None
            and row["transdate"].date() <= end_date
        ):
            by_product[row["companyid"].upper(), row["productkey"]].append(row)
    return by_product


def average_costs(folder: str, end_date: date) -> list[tuple]:
    results = []
    for key, rows in load_ledgers(folder, end_date).items():
        stock = Fraction(0)
        avg_cost = None
        receipt_count = 0
        for row in rows:
            qty = Fraction(row["netqty"])
            if (
                row["purchasetype"] == "Purchase Order"
                and qty > 0
                and row["netcost"] is not None
            ):
                cost = Fraction(row["netcost"])
                avg_cost = (
                    cost / qty
                    if avg_cost is None or stock <= 0
                    else (stock * avg_cost + cost) / (stock + qty)
                )
                receipt_count += 1
            stock += qty
        results.append(
            (*key, stock, receipt_count, None if avg_cost is None else float(avg_cost))
        )
    return results


def issue_costs(folder: str) -> list[tuple]:
    results = []
    for key, rows in load_ledgers(folder, transfers=False).items():
        receipts = [row for row in rows if row["netqty"] > 0]
        layers = deque(
            [row["netqty"], Fraction(row["netcost"] or 0) / Fraction(row["netqty"])]
            for row in receipts
        )
        for issue in (row for row in rows if row["netqty"] < 0):
            covered_qty, cost = 0, Fraction(0)
            while layers and covered_qty < -issue["netqty"]:
                consumed_qty = min(layers[0][0], -issue["netqty"] - covered_qty)
                covered_qty += consumed_qty
                cost += Fraction(consumed_qty) * layers[0][1]
                layers[0][0] -= consumed_qty
                if layers[0][0] == 0:
                    layers.popleft()
            results.append(
                (issue["recid"], *key, -issue["netqty"], covered_qty, float(cost))
            )
    return results


def repurchase_chains(folder: str, within_days: int = 15) -> list[tuple]:
    order_types = ("Return Order", "Purchase Order")
    results = []
    for key, rows in load_ledgers(folder).items():
        quantities = defaultdict(int)
        for row in rows:
            if row["purchasetype"] in order_types:
                quantities[row["transdate"].date(), row["purchasetype"]] += row[
                    "netqty"
                ]
        unvisited = set(quantities)
        while unvisited:
            chain = [unvisited.pop()]
            for day, kind in chain:
                neighbors = {
                    node
                    for node in unvisited
                    if node[1] != kind and abs((node[0] - day).days) <= within_days
                }
                unvisited -= neighbors
                chain += neighbors
            if len(chain) > 1:
                qtys_by_type = [
                    [quantities[node] for node in chain if node[1] == kind]
                    for kind in order_types
                ]
                results.append(
                    (
                        *key,
                        min(chain)[0],
                        max(chain)[0],
                        *map(len, qtys_by_type),
                        *map(sum, qtys_by_type),
                    )
                )
    return results
