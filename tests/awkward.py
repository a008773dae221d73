"""Generate small edge-case tables with boundary values for every rule, ties, nulls, duplicates and malformed text.

All rows are synthetic test data, and the garbled text is intentional.
"""

import random
from datetime import date, datetime, timedelta

from patronage.churn.accounts import SERVICES
from patronage.functions.calendar import DAY_MS
from patronage.media.response import CHANNELS

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'a "quoted", thing',
    "two\nlines",
    "CRÈME",
    "back\\slash",
    "#7",
    "NULL",
    "\U0001f381",
]
FIRST_DAY_MS = 19_400 * DAY_MS
HALF_HOUR_MS = 1_800_000


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_retail_lines(rng):
    boundaries = [
        datetime(2009, 12, 1),
        datetime(2010, 12, 1),
        datetime(2011, 12, 10),
        datetime(2010, 10, 1),
    ]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=-1),
        timedelta(hours=1),
        timedelta(days=30),
    ]
    rows = []
    for i in range(260):
        customer_id = rng.choice([None, 7, 7, 7, 2**60, *range(1, 30)])
        ordered_at = rng.choice(
            [
                *boundaries,
                *(
                    datetime(2010, 1, 5, 17) + timedelta(days=45 * step)
                    for step in range(14)
                ),
            ]
        )
        for _ in range(rng.randint(1, 6)):
            rows.append(
                {
                    "invoice": rng.choice(["", "", "", "", "", "0", "C", "c"])
                    + str(i % 200),
                    "stock_code": rng.choice(
                        [
                            "POST",
                            "post",
                            "TEST1",
                            "C2",
                            "S",
                            "ADJUST",
                            "BANK CHARGES",
                            " M",
                            *["10", "11", "020"] * 6,
                        ]
                    ),
                    "description": rng.choice(EDGE_CASE_STRINGS),
                    "quantity": rng.choice([-2, 0, 1, 1, 2, 2, 12]),
                    "invoice_date": ordered_at + rng.choice(offsets),
                    "price": rng.choice([-1.5, 0.0, 0.1, 0.1, 2.55, 2.55, 19.99]),
                    "customer_id": customer_id,
                    "country": rng.choice(
                        [
                            *["United Kingdom"] * 8,
                            "united kingdom",
                            "Éire",
                            f"Land {i % 20}",
                        ]
                    ),
                }
            )
    return _add_duplicates(rng, rows)


def _generate_campaign_sends(rng):
    funnels = [
        *[(0, 0, 0)] * 6,
        *[(1, 0, 0)] * 3,
        (1, 1, 0),
        (1, 1, 1),
        (0, 1, 0),
        (1, 0, 1),
        (None, 0, 0),
        (2, None, 0),
    ]
    start = datetime(2009, 8, 31, 9)
    boundaries = [
        start,
        datetime(2011, 2, 28, 9),
        datetime(2011, 2, 28, 8),
        datetime(2011, 8, 31, 9),
    ]
    rows = [
        {
            "campaign_id": f"send-{i}",
            "customer_id": rng.choice([None, 7, 7, 7, 999, *range(1, 20)]),
            "send_datetime": rng.choice(
                [
                    *boundaries,
                    *(start + timedelta(days=31 * step) for step in range(25)),
                ]
            ),
            "send_hour": rng.choice([0, 10, 10, 10, 17, 23, 23, 24]),
            "send_dow": rng.choice([0, 1, 1, 1, 6, 6, 7]),
            **dict(zip(("opened", "clicked", "purchased"), rng.choice(funnels))),
            "channel": rng.choice([*["email"] * 12, "Email", "email "]),
        }
        for i in range(700)
    ]
    return _add_duplicates(rng, rows)


def _generate_account(rng, subscriber_id, contracts):
    yes_no_values = ["Yes", "Yes", "No", "No", "yes", None]
    return {
        "subscriber_id": subscriber_id,
        "gender": rng.choice(["Male", "Female", None]),
        "senior_citizen": rng.choice([0, 1]),
        **{
            column: rng.choice(yes_no_values)
            for column in ("partner", "dependents", "paperless_billing", *SERVICES)
        },
        "tenure": rng.choice([-1, 0, 0, 1, 12, 13, 36, 37, 60, 72, 73]),
        "internet_service": rng.choice(["DSL", "Fiber optic", "No", "dsl"]),
        "contract": rng.choice(contracts),
        "payment_method": rng.choice(
            ["Electronic check", "Mailed check", "Credit card (automatic)", None]
        ),
        "monthly_charges": rng.choice([0.0, 20.0, 20.0, 29.95, 70.25, 70.25, 110.5]),
        "total_charges": rng.choice(
            [None, " ", "1e3", "12.", "5\n", "٣", *["100", " 2500.75 ", "-3.5"] * 6]
        ),
        "churn": rng.choice(["Yes", "No", "No", "yes"]),
    }


def _generate_account_ids():
    return [
        *(f"{i:04d}-AB{i % 7}CD" for i in range(150)),
        " 0001-ab1cd ",
        "0002-ab2cd",
        "é%_0000",
        "",
    ]


def _generate_subscriber_refreshes(rng):
    rows = [
        {**_generate_account(rng, subscriber_id, contracts), "refresh_date": day}
        for day, contracts in (
            (date(2023, 4, 1), ["Month-to-month", "One year"]),
            (date(2023, 7, 1), ["Three year"]),
        )
        for subscriber_id in rng.sample(
            [*_generate_account_ids(), "new-1", "new-2", "NEW-1"], 120
        )
    ]
    return _add_duplicates(rng, rows)


def _generate_risk_log(rng):
    scores = [
        None,
        -1.0,
        1.5,
        0.0,
        0.0,
        0.1,
        0.2,
        0.29,
        0.3,
        0.3,
        0.3,
        0.4,
        0.5,
        0.57,
        0.6,
        0.7,
        0.7,
        0.9,
        1.0,
    ]
    timestamps = [
        datetime(2023, 1, 31, 23, 59, 59),
        datetime(2023, 2, 1),
        datetime(2023, 4, 2),
        datetime(2023, 4, 3),
    ]
    rows = [
        {
            **_generate_account(
                rng, "", ["Month-to-month", "One year", "Two year", None]
            ),
            "case_id": case_id,
            "scored_at": rng.choice(timestamps),
            "score": rng.choice([*scores, rng.random(), rng.random()]),
            "churned": rng.choice([0, 0, 0, 1, 1, None, 2]),
        }
        for case_id in range(400)
    ]
    return _add_duplicates(rng, rows)


def _generate_media_weeks(rng):
    return [
        {
            "market_id": market,
            "date_week": date(2019, 12, 30) + timedelta(weeks=week + (week > 4)),
            "revenue": (
                0.0
                if market == 2
                else rng.choice([0.0, *(rng.uniform(900, 1100) for _ in range(9))])
            ),
            **{
                f"{channel}_spend": rng.choice(
                    [0.0, rng.uniform(1, 90), rng.uniform(1, 90)]
                )
                for channel in CHANNELS
            },
            "print_spend": 0.1 if market == 3 else float(week >= 156),
            "newsletter_sends": (
                None if market == 4 and week > 100 else rng.uniform(1, 9)
            ),
            "competitor_index": rng.uniform(0.9, 1.1),
            "event_flag": rng.choice([0, 1]),
        }
        for market, num_weeks in enumerate([1, 9, 156, 157, 170, 12], 1)
        for week in range(num_weeks)
    ]


def _generate_media_draws(rng):
    chain_lengths_by_market = {
        1: [1],
        2: [3, 3],
        3: [20, 1],
        4: [30],
        5: [9, 12, 15],
        9: [2, 2],
    }
    return [
        {
            "market_id": market,
            "channel": channel,
            "chain_no": chain,
            "draw_no": 50 * draw,
            "alpha": (
                0.995 if channel == "tv" else rng.choice([0.0, 0.1, 0.2, 0.3, 0.7])
            ),
            "lam": rng.uniform(0.1, 2),
            "beta": 0.0 if market == 2 else rng.uniform(0, 300),
        }
        for market, chain_lengths in chain_lengths_by_market.items()
        for channel in CHANNELS[: 3 if market == 4 else None]
        for chain, num_draws in enumerate(chain_lengths)
        for draw in range(num_draws)
    ]


def _generate_scoring_requests(rng):
    raw_ids = [
        None,
        "",
        " 7 ",
        "007",
        "7\n",
        "0",
        "-7",
        "3",
        "28",
        "9" * 19,
        "999",
        "b1",
        "%",
        "É",
        "é",
        "00",
        "0002-ab2cd",
    ]
    return [
        {
            "request_id": request_id,
            "received_at": datetime(2024, 1, 1),
            "request_kind": rng.choice(["customer", "subscriber", "spend", "Spend"]),
            "typed_id": rng.choice(
                [*raw_ids, "9999-ZZZZZ", *_generate_account_ids()[:9]]
            ),
            "market_id": rng.choice([None, 1, 2, 3, 4, 5, 5, 6, 9]),
            "spend": rng.choice(
                [
                    None,
                    *[
                        {
                            channel: rng.choice([None, -1.0, *[0.0, 7.5, 4e3] * 6])
                            for channel in CHANNELS
                        }
                    ]
                    * 9,
                ]
            ),
        }
        for request_id in range(300)
    ]


def _generate_visitor_events(rng):
    offsets = [
        0,
        0,
        1,
        HALF_HOUR_MS,
        HALF_HOUR_MS + 1,
        2 * HALF_HOUR_MS + 1,
        3 * HALF_HOUR_MS + 2,
        DAY_MS - 1,
    ]
    rows = [
        {
            "event_ms": FIRST_DAY_MS
            + rng.choice([0, 45, 89, 90, 105, 119, 120, 134, 135]) * DAY_MS
            + rng.choice(offsets),
            "visitor_id": rng.choice(
                [1, 2**40, rng.randint(2, 12), rng.randint(13, 90)]
            ),
            "event_type": rng.choice(
                ["view", "view", "view", "addtocart", "transaction"]
            ),
            "item_id": rng.choice([1, rng.randint(2, 8), rng.randint(9, 40)]),
            "transaction_id": rng.choice([None, None, 1, 2]),
        }
        for _ in range(900)
    ]
    return _add_duplicates(rng, rows)


def _generate_item_properties(rng):
    values_by_property = {
        "categoryid": [
            None,
            "",
            "unknown",
            "3\n",
            "9" * 19,
            "404",
            *["1", "03", "12", "21", "30", "33", "40"] * 2,
        ],
        "available": [None, "0", "1", "1", " 1"],
        "790": [None, "n5", "n5.000", "n5.000", "n12.500", "n100.000", "n-1.0"],
        "CategoryId": EDGE_CASE_STRINGS,
    }
    property_names = rng.choices(list(values_by_property), k=450)
    rows = [
        {
            "recorded_ms": FIRST_DAY_MS + rng.choice([0, 7, 130]) * DAY_MS,
            "item_id": rng.randint(1, 45) + rng.choice([0, 0, 0, 100]),
            "property_name": name,
            "property_value": rng.choice(values_by_property[name]),
        }
        for name in property_names
    ]
    return _add_duplicates(rng, rows)


def _generate_category_tree():
    valid_parents = {1: None, **{category: category - 1 for category in range(2, 13)}}
    invalid_parents = {20: 404, 21: 20, 30: 31, 31: 32, 32: 30, 33: 30, 40: 40}
    return [
        {"category_id": category, "parent_id": parent}
        for category, parent in (valid_parents | invalid_parents).items()
    ]


def generate_edge_case_tables(seed):
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "retail_lines": _generate_retail_lines(rng),
        "campaign_sends": _generate_campaign_sends(rng),
        "subscribers": [
            _generate_account(rng, key, ["Month-to-month", "One year", "one year"])
            for key in _generate_account_ids()
        ],
        "subscriber_refreshes": _generate_subscriber_refreshes(rng),
        "risk_log": _generate_risk_log(rng),
        "media_weeks": _generate_media_weeks(rng),
        "media_draws": _generate_media_draws(rng),
        "scoring_requests": _generate_scoring_requests(rng),
        "visitor_events": _generate_visitor_events(rng),
        "item_properties": _generate_item_properties(rng),
        "category_tree": _generate_category_tree(),
    }
