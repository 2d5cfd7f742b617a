"""Compare reports on the dirty dataset with pure-Python reference implementations.

The references use neither SQL nor Spark. Those for reports that aggregate another query take
that query's output as input, since it is tested separately.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import accumulate, product
from statistics import mean, median
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.support import assert_same_rows, compute_pairwise_auc
from tillwright.operators.churn.features import NUMERIC_FEATURES, TEXT_FEATURES
from tillwright.operators.churn.monitoring import feature_drift
from tillwright.queries.catalogue import QUERIES
from tillwright.sources.raw import RAW_COLUMNS

CENT = Decimal("0.01")
TIME_COLUMNS = list(RAW_COLUMNS["raw_orders"])[3:]
FULFILMENT_STEPS = ("purchase", "approval", "handover", "delivery", "estimate")


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        well_formed = re.fullmatch(
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", text or ""
        )
        return datetime.fromisoformat(text) if well_formed else None
    except ValueError:
        return None


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def ratio(numerator, denominator) -> float | None:
    return (
        float((Decimal(numerator) / denominator).quantize(CENT, ROUND_HALF_UP))
        if denominator
        else None
    )


def revenue(rows) -> Decimal:
    return sum(row.price for row in rows)


def month_of(order) -> int:
    return order.day.year * 12 + order.day.month - 1


def month_index_to_date(month: int) -> date:
    return date(month // 12, month % 12 + 1, 1)


def is_late(order) -> bool:
    return (
        bool(order.delivery and order.estimate)
        and order.delivery.date() > order.estimate.date()
    )


class Shop:
    """Raw rows as linked objects. An order's ``price`` is the sum of its positive line prices."""

    def __init__(self, tables, run):
        self.run = run
        self.raw = {
            table: [
                SimpleNamespace(**dict(zip(RAW_COLUMNS[table], row))) for row in rows
            ]
            for table, rows in tables.items()
        }
        self.english = dict(tables["raw_translations"])
        categories = {
            product_id: (self.english.get(name) or "unknown")
            .replace("_", " ")
            .title()
            .strip()
            for product_id, name, *_ in tables["raw_products"]
        }
        self.sellers = {
            row[0]: row[3] and row[3].upper().strip() for row in tables["raw_sellers"]
        }
        accounts = {row[0]: row for row in tables["raw_customers"]}
        valid_lines = (
            line for line in self.raw["raw_order_items"] if (line.price or 0) > 0
        )
        lines_by_order = group_by(valid_lines, lambda line: line.order_id)
        self.orders = self.raw["raw_orders"]
        for order in self.orders:
            vars(order).update(
                zip(
                    FULFILMENT_STEPS,
                    [parse_timestamp(vars(order)[name]) for name in TIME_COLUMNS],
                )
            )
            order.day, order.known = order.purchase and order.purchase.date(), False
            order.lines = lines_by_order[order.order_id]
            order.price = revenue(order.lines)
            for line in order.lines:
                line.order, line.category = order, categories.get(line.product_id)
            if order.customer_id in accounts:
                _, order.person, order.zip_code, _, state = accounts[order.customer_id]
                order.state, order.known = state and state.upper().strip(), True
        self.today = max(order.day for order in self.orders if order.day)
        self.delivered = [
            order for order in self.orders if order.order_status == "delivered"
        ]
        self.delivered.sort(
            key=lambda order: (order.purchase or datetime.max, order.order_id)
        )
        self.sold = [line for order in self.delivered for line in order.lines]
        matched_orders = [order for order in self.delivered if order.known]
        self.master = [order for order in matched_orders if order.day and order.lines]
        self.people = group_by(matched_orders, lambda order: order.person)
        self.dated_people = group_by(
            (o for o in matched_orders if o.day), lambda order: order.person
        )


def cleaning_loss_report(shop):
    def count_affected(table, columns, rule, predicate):
        for column in columns:
            values = [vars(row)[column] for row in shop.raw[table]]
            yield table, column, rule, sum(map(predicate, values)), len(values)

    def is_invalid(text):
        return text is not None and not parse_timestamp(text)

    _, category, *measures = RAW_COLUMNS["raw_products"]
    yield from count_affected("raw_orders", TIME_COLUMNS, "invalid_time", is_invalid)
    yield from count_affected(
        "raw_order_items", ["shipping_limit_date"], "invalid_time", is_invalid
    )
    yield from count_affected(
        "raw_order_items", ["price"], "dropped", lambda price: (price or 0) <= 0
    )
    yield from count_affected(
        "raw_products", measures, "zero_filled", lambda n: n is None or n != n
    )
    yield from count_affected(
        "raw_products",
        [category],
        "unknown_category",
        lambda name: not shop.english.get(name),
    )


def order_timeline_anomalies(shop):
    for order in shop.orders:
        if not order.purchase:
            yield order.order_id, "no_purchase_time", None
        if order.order_status == "delivered" and not order.delivery:
            yield order.order_id, "delivered_without_time", None
        for first, second in [
            *zip(FULFILMENT_STEPS[:3], FULFILMENT_STEPS[1:]),
            ("purchase", "delivery"),
        ]:
            start, end = vars(order)[first], vars(order)[second]
            if start and end and end < start:
                yield order.order_id, f"{second}_before_{first}", (
                    start - end
                ).total_seconds()


def revenue_reconciliation(shop):
    total = revenue(shop.delivered)
    undated = revenue(order for order in shop.delivered if not order.day)
    unmatched_orders = [order for order in shop.delivered if not order.known]
    excluded_revenue = {
        "monthly_revenue": (undated, 0, 0),
        "rfm_base": (0, revenue(unmatched_orders), 0),
        "customer_summary": (0, revenue(unmatched_orders), 0),
        "orders_master": (
            undated,
            revenue(order for order in unmatched_orders if order.day),
            0,
        ),
        "category_summary": (
            0,
            0,
            revenue(line for line in shop.sold if line.category is None),
        ),
    }
    for report, excluded in excluded_revenue.items():
        yield report, *map(float, (total, total - sum(excluded), *excluded))


def payment_reconciliation(shop):
    payments = group_by(shop.raw["raw_payments"], lambda payment: payment.order_id)
    for order in shop.orders:
        billed = order.price + sum(line.freight_value or 0 for line in order.lines)
        paid = sum(payment.payment_value or 0 for payment in payments[order.order_id])
        problems = {
            "no_payment": not payments[order.order_id],
            "no_lines": not order.lines,
            "underpaid": paid < billed,
            "overpaid": True,
        }
        if paid != billed:
            problem = next(filter(problems.get, problems))
            yield order.order_id, order.order_status, billed, paid, paid - billed, problem


def monthly_revenue_growth(shop):
    months = group_by(
        (order for order in shop.delivered if order.day and order.lines), month_of
    )
    running_total = 0
    for month in range(min(months), max(months) + 1):
        current, *lagged = (revenue(months[month - lag]) for lag in (0, 1, 12))
        running_total += current
        growth = (ratio(100 * (current - previous), previous) for previous in lagged)
        yield month // 12, month % 12 + 1, float(current), *growth, float(running_total)


def daily_revenue_trend(shop):
    orders = [order for order in shop.delivered if order.day and order.lines]
    day = min(order.day for order in shop.orders if order.day)
    while day <= shop.today:
        starts = day, day - timedelta(6), day - timedelta(27), date(day.year, 1, 1)
        windows = [
            [order for order in orders if start <= order.day <= day] for start in starts
        ]
        yield day, day.weekday() >= 5, len(windows[0]), *(
            float(revenue(window)) for window in windows
        )
        day += timedelta(1)


def new_vs_returning_revenue(shop):
    for month, orders in group_by(shop.master, month_of).items():
        groups = group_by(orders, lambda order: order is shop.people[order.person][0])
        new, repeat = groups[True], groups[False]
        metrics = len(new), len(repeat), float(revenue(new)), float(revenue(repeat))
        yield month // 12, month % 12 + 1, *metrics, ratio(
            100 * revenue(repeat), revenue(orders)
        )


def cohort_retention(shop):
    customer_months = [
        set(map(month_of, orders)) for orders in shop.dated_people.values()
    ]
    for start, cohort in group_by(customer_months, min).items():
        for offset, month in enumerate(
            range(start, max(map(max, customer_months)) + 1)
        ):
            active = sum(month in months for months in cohort)
            yield month_index_to_date(start), offset, len(cohort), active, ratio(
                100 * active, len(cohort)
            )


def next_category_flows(shop):
    flows, source_counts = Counter(), Counter()
    for orders in shop.dated_people.values():
        baskets = [
            {line.category for line in order.lines} - {None} for order in orders[:2]
        ]
        if len(baskets) == 2 and baskets[1]:
            flows.update(product(*baskets))
            source_counts.update(baskets[0])
    for (source, target), count in flows.items():
        yield source, target, count, source_counts[source], ratio(
            100 * count, source_counts[source]
        )


def compute_ntiles(values: dict, num_buckets: int) -> dict:
    ranked = sorted(
        values, key=lambda customer: (values[customer], customer is None, customer)
    )
    buckets = np.array_split(np.array(ranked, object), num_buckets)
    return {
        customer: ntile
        for ntile, bucket in enumerate(buckets, 1)
        for customer in bucket
    }


def compute_rfm_segments(orders, as_of: date) -> dict:
    """Return each customer's segment, recency, frequency and spend.

    Customers with no dated orders rank as the most recent.
    """
    customers = group_by(
        (o for o in orders if o.known and o.lines), lambda order: order.person
    )
    recency = {
        customer: min(
            ((as_of - order.day).days for order in history if order.day),
            default=-math.inf,
        )
        for customer, history in customers.items()
    }
    measures = {
        c: (-recency[c], len(history), revenue(history))
        for c, history in customers.items()
    }
    scores = [
        compute_ntiles({c: values[i] for c, values in measures.items()}, 4)
        for i in range(3)
    ]
    segments = ["Lost"] * 5 + ["At Risk"] * 2 + ["Loyal"] * 3 + ["Champion"] * 3
    return {
        customer: (
            segments[sum(score[customer] for score in scores)],
            recency[customer],
            *values[1:],
        )
        for customer, values in measures.items()
    }


def rfm_segment_summary(shop):
    customers = compute_rfm_segments(shop.delivered, shop.today).values()
    for segment, members in group_by(customers, lambda customer: customer[0]).items():
        _, recencies, frequencies, spends = zip(*members)
        valid_recencies = list(filter(math.isfinite, recencies))
        size = len(members)
        spend = sum(spends)
        means = ratio(sum(valid_recencies), len(valid_recencies)), ratio(
            sum(frequencies), size
        )
        share = ratio(100 * spend, sum(customer[3] for customer in customers))
        yield segment, size, ratio(100 * size, len(customers)), *means, float(
            spend
        ), share


def rfm_segment_migration(shop):
    cutoff = shop.today - timedelta(180)
    previous = compute_rfm_segments(
        (o for o in shop.delivered if o.day and o.day <= cutoff), cutoff
    )
    current = compute_rfm_segments(shop.delivered, shop.today)
    transitions = [
        (previous.get(customer, ["New"])[0], current[customer][0])
        for customer in current
    ]
    source_counts = Counter(source for source, _ in transitions)
    for (source, target), count in Counter(transitions).items():
        yield source, target, count, ratio(100 * count, source_counts[source])


def revenue_concentration(shop):
    spends = sorted(filter(None, map(revenue, shop.people.values())), reverse=True)
    buckets = np.array_split(np.array(spends), 10)
    for decile, (bucket, cumulative) in enumerate(
        zip(buckets, accumulate(map(sum, buckets))), 1
    ):
        shares = (
            ratio(100 * amount, sum(spends)) for amount in (sum(bucket), cumulative)
        )
        yield decile, len(bucket), float(min(bucket)), float(sum(bucket)), *shares


def order_count(lines) -> int:
    return len({line.order_id for line in lines})


def group_by_category(lines) -> dict:
    matched_lines = (line for line in lines if line.category is not None)
    return group_by(matched_lines, lambda line: line.category)


def top_categories(shop):
    categories = sorted(group_by_category(shop.sold).items())
    for ranking, measure in (("revenue", revenue), ("orders", order_count)):
        top_n = sorted(categories, key=lambda category: -measure(category[1]))[:10]
        for rank, (name, lines) in enumerate(top_n, 1):
            yield ranking, rank, name, order_count(lines), float(revenue(lines))


def top_products_per_category(shop):
    for category, lines in group_by_category(shop.sold).items():
        products = sorted(group_by(lines, lambda line: line.product_id).items())
        top_n = sorted(products, key=lambda item: -revenue(item[1]))[:5]
        for rank, (product_id, group) in enumerate(top_n, 1):
            share = ratio(100 * revenue(group), revenue(lines))
            yield category, rank, product_id, len(group), order_count(group), float(
                revenue(group)
            ), share


def seller_scorecard(shop):
    scored = (
        review for review in shop.raw["raw_reviews"] if review.review_score is not None
    )
    reviews = group_by(scored, lambda review: review.order_id)
    matched_lines = (line for line in shop.sold if line.seller_id in shop.sellers)
    for seller, lines in group_by(matched_lines, lambda line: line.seller_id).items():
        orders = {line.order_id: line.order for line in lines}
        scores = [
            mean(r.review_score for r in reviews[key])
            for key in orders
            if key in reviews
        ]
        first_orders = [
            o for o in orders.values() if o.known and o is shop.people[o.person][0]
        ]
        sales = float(revenue(lines)), len(orders), sum(map(is_late, orders.values()))
        retained = sum(len(shop.people[order.person]) > 1 for order in first_orders)
        avg_score = float(mean(scores)) if scores else None
        yield seller, shop.sellers[seller], *sales, avg_score, len(
            first_orders
        ), retained


def delivery_by_route(shop):
    routes = defaultdict(list)
    for order in shop.master:
        if order.delivery and order.delivery.date() >= order.day:
            sellers = shop.sellers.keys() & {line.seller_id for line in order.lines}
            for origin in set(map(shop.sellers.get, sellers)):
                routes[origin, order.state].append(order)
    for route, orders in routes.items():
        days = sum((order.delivery.date() - order.day).days for order in orders)
        late = sum(map(is_late, orders))
        with_estimate = sum(bool(order.estimate) for order in orders)
        yield *route, len(orders), ratio(days, len(orders)), late, ratio(
            100 * late, with_estimate
        )


def fulfilment_funnel(shop):
    for month, orders in group_by(
        (order for order in shop.orders if order.day), month_of
    ).items():
        timestamps = [
            [vars(order)[step] for order in orders] for step in FULFILMENT_STEPS[:4]
        ]
        hours = []
        for starts, ends in zip(timestamps, timestamps[1:]):
            durations = [
                (b - a).total_seconds()
                for a, b in zip(starts, ends)
                if a and b and a <= b
            ]
            hours.append(ratio(sum(durations), 3600 * len(durations)))
        counts = (sum(map(bool, step)) for step in timestamps[:3])
        delivered = sum(order.order_status == "delivered" for order in orders)
        yield month // 12, month % 12 + 1, *counts, delivered, ratio(
            100 * delivered, len(orders)
        ), *hours


def customer_type_split(shop):
    types = Counter(row.customer_type for row in shop.run("customer_summary"))
    return [
        (name, count, ratio(100 * count, types.total()))
        for name, count in types.items()
    ]


def revenue_by_state(shop):
    for state, orders in group_by(shop.master, lambda order: order.state).items():
        yield state, len(orders), float(revenue(orders))


def revenue_by_zip(shop):
    distinct = {tuple(vars(row).values())[:3] for row in shop.raw["raw_geolocation"]}
    valid = (
        row for row in distinct if None not in row and not any(map(math.isnan, row[1:]))
    )
    points = group_by(valid, lambda row: row[0])
    for zip_code, orders in group_by(shop.master, lambda order: order.zip_code).items():
        centre = [median(values) for values in list(zip(*points[zip_code]))[1:]] or (
            None,
            None,
        )
        yield zip_code, len(orders), float(revenue(orders)), len(
            points[zip_code]
        ), *centre


def dashboard_cube(shop):
    cells = defaultdict(list)
    for order, grouping_id in product(shop.master, range(8)):
        for category, lines in group_by_category(order.lines).items():
            dims = zip(
                (4, 2, 1), (month_index_to_date(month_of(order)), order.state, category)
            )
            cells[
                grouping_id,
                *(None if grouping_id & bit else value for bit, value in dims),
            ] += lines
    for cell, lines in cells.items():
        customers = {line.order.person for line in lines}
        yield *cell, float(revenue(lines)), order_count(lines), len(customers)


def churn_horizon_labels(shop):
    for customer, orders in shop.dated_people.items():
        first_date = orders[0].day
        next_date = next(
            (order.day for order in orders if order.day > first_date), None
        )
        days = next_date and (next_date - first_date).days
        observed = first_date + timedelta(180) <= shop.today
        yield customer, first_date, next_date, days, (
            int(not next_date or days > 180) if observed else None
        )


def get_feature_value(row, feature: str) -> str:
    return "unknown" if row[feature] is None else row[feature]


def churn_by_first_experience(shop):
    labels_by_bucket = defaultdict(list)
    for row in shop.run("churn_features"):
        days_early = row.days_early_or_late
        timing = (
            "unknown"
            if days_early is None
            else ("on_time", "early", "late")[np.sign(days_early)]
        )
        buckets = {name: get_feature_value(row, name) for name in TEXT_FEATURES}
        buckets |= {"review": str(math.floor(row.review_score)), "punctuality": timing}
        for bucket in buckets.items():
            labels_by_bucket[bucket].append(row.churned)
    for bucket, labels in labels_by_bucket.items():
        yield *bucket, len(labels), sum(labels), ratio(100 * sum(labels), len(labels))


def encode_categories(shop):
    for feature in TEXT_FEATURES:
        counts = Counter(
            get_feature_value(row, feature) for row in shop.run("churn_features")
        )
        for code, value in enumerate(sorted(counts)):
            yield feature, value, code, counts[value]


def churn_feature_matrix(shop):
    codes = {
        (feature, value): code for feature, value, code, _ in encode_categories(shop)
    }
    for row in shop.run("churn_features"):
        features = [row[name] or 0 for name in NUMERIC_FEATURES]
        features += [
            codes[name, get_feature_value(row, name)] for name in TEXT_FEATURES
        ]
        yield row.unique_customer_id, row.category, row.seller_state, *features, row.churned


def balanced_class_weights(shop):
    class_counts = Counter(row.churned for row in shop.run("churn_features"))
    test_count = math.ceil(class_counts.total() / 5)
    test_retained = math.floor(
        test_count * class_counts[0] / class_counts.total() + 0.5
    )
    train_counts = class_counts - Counter(
        {0: test_retained, 1: test_count - test_retained}
    )
    return [
        (label, n, train_counts.total() / 2 / n) for label, n in train_counts.items()
    ]


def feature_roc_auc(shop):
    for name in NUMERIC_FEATURES:
        rows = [
            (r.churned, r[name])
            for r in shop.run("churn_features")
            if r[name] is not None
        ]
        churned = sum(label for label, _ in rows)
        yield name, churned, len(rows) - churned, compute_pairwise_auc(rows)


def review_rule_baseline(shop):
    for threshold in range(1, 6):
        confusion = Counter(
            (r.review_score <= threshold, r.churned) for r in shop.run("churn_features")
        )
        tp, fp, fn, tn = counts = [confusion[key] for key in product((1, 0), repeat=2)]
        precision, recall = tp / (tp + fp), tp / (tp + fn)
        f1 = 2 * tp / (2 * tp + fp + fn)
        accuracy = (tp + tn) / confusion.total()
        macro_recall = (recall + tn / (tn + fp)) / 2
        yield threshold, *counts, precision, recall, f1, accuracy, macro_recall


REFERENCE_IMPLEMENTATIONS = {
    name: func for name, func in dict(vars()).items() if name in QUERIES
}


@pytest.fixture(scope="module")
def shop(spark, messy_shop) -> Shop:
    run = cache(lambda name: QUERIES[name](spark, messy_shop).collect())
    return Shop(shops.generate_dirty_tables(), run)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_report_matches_reference_implementation(shop, name):
    assert shop.run(name)
    assert_same_rows(shop.run(name), REFERENCE_IMPLEMENTATIONS[name](shop))


def test_drift_is_detected_only_in_shifted_feature(messy_features):
    baseline_df = messy_features.withColumn("purchase_date", F.lit(date(2023, 1, 1)))
    shifted = {
        "purchase_date": F.lit(date(2024, 1, 1)),
        "delivery_days": F.col("delivery_days") + 9,
    }
    drift_df = feature_drift(
        baseline_df.union(baseline_df.withColumns(shifted)), date(2023, 6, 1)
    )
    psi_by_feature = {row.feature: row.stability_index for row in drift_df.collect()}
    assert psi_by_feature.pop("delivery_days") > 0.25
    assert set(psi_by_feature.values()) == {0}
