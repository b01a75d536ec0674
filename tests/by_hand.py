"""Naive Python reference implementations for logic that can't be expressed in SQL."""

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import combinations

import numpy as np

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?", re.ASCII)


def parse_integer(text: str | None, bits: int) -> int | None:
    if text is None or not NUMBER_PATTERN.fullmatch(text.strip()):
        return None
    value = Decimal(text.strip())
    in_range = -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    return int(value) if in_range and value == int(value) else None


def parse_amount(text: str | None) -> Decimal | None:
    if text is None or not NUMBER_PATTERN.fullmatch(text.strip()):
        return None
    with localcontext(prec=2_000):
        value = Decimal(text.strip()).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return value if abs(value) < 10**14 else None


def clock_time(text: str | None) -> datetime | None:
    if text is None or not TIMESTAMP_PATTERN.fullmatch(text.strip()):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


def filter_purchases(fact_rows: Iterable[dict]) -> list[dict]:
    return [
        line for line in fact_rows if line["revenue_eligible"] and line["quantity"] > 0
    ]


def build_baskets(fact_rows: Iterable[dict]) -> list[set]:
    products_by_invoice = defaultdict(set)
    for line in filter_purchases(fact_rows):
        products_by_invoice[line["invoice_no"]].add(line["product_code"])
    return list(products_by_invoice.values())


def count_pairs(baskets: Iterable[set], min_count: int) -> dict[tuple, int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_count}


def find_frequent_itemsets(baskets: list[set], min_count: int) -> dict[tuple, int]:
    itemset_counts = {}

    def extend_itemset(itemset: tuple, matching_baskets: list[set]) -> None:
        candidate_counts = Counter(
            i
            for basket in matching_baskets
            for i in basket
            if not itemset or i > itemset[-1]
        )
        for item, count in candidate_counts.items():
            if count >= min_count:
                itemset_counts[(*itemset, item)] = count
                extend_itemset(
                    (*itemset, item),
                    [basket for basket in matching_baskets if item in basket],
                )

    extend_itemset((), baskets)
    return {
        itemset: count for itemset, count in itemset_counts.items() if len(itemset) > 1
    }


def compute_pagerank(edge_weights: dict[tuple, int]) -> dict:
    """Compute exact PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edge_weights for node in edge})
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edge_weights.items():
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def allocate_returns(fact_rows: Iterable[dict]) -> list[tuple]:
    """Allocate returns to earlier purchases in FIFO order, per customer and product."""
    queues = defaultdict(deque)
    allocations = []
    for line in sorted(
        fact_rows, key=lambda line: (line["invoice_at"], line["sale_line_id"])
    ):
        if line["customer_id"] is None:
            continue
        queue = queues[line["customer_id"], line["product_code"]]
        if line["revenue_eligible"] and line["quantity"] > 0:
            queue.append(dict(line))
        elif line["quantity"] < 0 and line["unit_price_gbp"] > 0:
            remaining_units = -line["quantity"]
            while remaining_units and queue:
                purchase = queue[0]
                units = min(remaining_units, purchase["quantity"])
                amount = units * purchase["unit_price_gbp"]
                allocations.append(
                    (line["sale_line_id"], purchase["sale_line_id"], units, amount)
                )
                remaining_units -= units
                purchase["quantity"] -= units
                if not purchase["quantity"]:
                    queue.popleft()
            if remaining_units:
                allocations.append((line["sale_line_id"], None, remaining_units, None))
    return allocations
