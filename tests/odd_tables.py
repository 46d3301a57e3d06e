"""Build a copy of the small test tables with nulls, duplicates, hot keys, negative ids and edge-case values.

The texts and ids in this module are synthetic test data, and some are deliberately malformed.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "listings": {"listing_id", "created", "manager_id", "building_id", "price"},
    "bank_snapshots": {"ncodpers", "fecha_dato"},
    "shop_transactions": {"transaction_id", "client_id", "store_id"},
    "flat_deals": {"deal_id", "deal_date"},
    "devices": {"line_no", "device_id"},
    "device_events": {"event_id", "device_id", "event_time"},
    "app_events": {"event_id", "app_id"},
    "app_labels": {"app_id", "label_id"},
    "question_pairs": {"pair_id"},
    "loan_applications": {"loan_id"},
    "outlet_products": {"item_identifier", "outlet_identifier"},
    "submissions": {"file_name", "listing_id", "deal_id", "ncodpers"},
    "orders": {"o_orderkey"},
    "lineitem": {"l_orderkey"},
    "documents": {"doc_id"},
    "labels": {"doc_id"},
    "embeddings": {"vec_id"},
}
TABLES_ALLOWING_DUPLICATES = {
    "bank_snapshots",
    "app_events",
    "app_labels",
    "submissions",
    "lineitem",
}

# About a third of each table's rows are assigned this value to simulate data skew.
HOT_KEYS = {
    "listings": {"manager_id": "hot"},
    "shop_transactions": {"client_id": 1000},
    "flat_deals": {"sub_area": "Hot"},
    "app_events": {"app_id": 7},
    "question_pairs": {"question1": "Is this the hub?"},
    "lineitem": {"l_orderkey": 7},
}

SPECIAL_CHARS_TEXT = 'a "quoted" back\\slash\\", comma\r\nnew line\N{NO-BREAK SPACE}\N{HOUSE BUILDING}\N{IDEOGRAPHIC SPACE}'

# Each entry overrides columns in a copy of the table's first row, which is then appended to the table.
EDGE_CASE_ROWS = {
    "listings": [
        {
            "listing_id": -3,
            "created": "2016-09-25 03:00:00",
            "manager_id": "-1",
            "time_stamp": -1,
            "price": 0,
        },
        {
            "listing_id": -5,
            "created": "2016-01-01 23:59:59",
            "manager_id": "-1",
            "time_stamp": 2**62,
            "bedrooms": 0,
        },
        {
            "listing_id": -6,
            "description": SPECIAL_CHARS_TEXT,
            "display_address": "\N{EM SPACE}W. 1st  ST\t",
            "bathrooms": 0.0,
        },
        {
            "listing_id": -7,
            "description": " !<br /><br />\N{NO-BREAK SPACE}",
            "display_address": "",
            "photos": [],
        },
        {
            "listing_id": -8,
            "description": "",
            "features": [None, "", " ", "Gym", "gym", "Pre-War", *["Café 24"] * 12],
        },
        {
            "listing_id": -9,
            "latitude": 40.86,
            "longitude": -73.85,
            "interest_level": "high",
            "features": [],
        },
        {
            "listing_id": -11,
            "latitude": 40.6399996,
            "longitude": -74.0200004,
            "time_stamp": 0,
            "photos": [None, ""],
        },
    ],
    "bank_snapshots": [
        {
            "ncodpers": -1,
            "age": "NaN",
            "renta": " Infinity",
            "antiguedad": "1e2",
            "sexo": "X",
            "nomprov": SPECIAL_CHARS_TEXT,
        },
        {
            "ncodpers": -2,
            "age": "30d",
            "renta": "1e999",
            "antiguedad": "\t8\n",
            "indrel_1mes": " 2.0 ",
            "sexo": " V",
        },
        {
            "ncodpers": -3,
            "fecha_dato": dt.date(2015, 6, 28),
            "ind_cco_fin_ult1": 1,
            "ind_cno_fin_ult1": 2,
        },
    ],
    "shop_transactions": [
        {
            "transaction_id": -1,
            "client_id": -5,
            "transaction_date": "31-dec-05",
            "dob": "29-Feb-00",
            "gender": SPECIAL_CHARS_TEXT,
        },
        {
            "transaction_id": -2,
            "client_id": -5,
            "transaction_date": "01-JAN-06",
            "dob": "29-Feb-01",
        },
        {
            "transaction_id": -3,
            "client_id": -6,
            "transaction_date": "01-Jan-07",
            "store_id": 1,
        },
        {"transaction_id": -4, "transaction_date": "31-Feb-05"},
        {"transaction_id": -5, "transaction_date": "1-Jan-05"},
        {"transaction_id": -6, "transaction_date": "01-Jan-05\n"},
        {"transaction_id": -7, "transaction_date": "01-Jan-99", "store_id": 2},
    ],
    "flat_deals": [
        {
            "deal_id": -1,
            "deal_date": dt.date(2016, 1, 1),
            "full_sq": 160.0,
            "life_sq": 40.0,
            "price_doc": None,
        },
        {
            "deal_id": -2,
            "deal_date": dt.date(2010, 12, 31),
            "full_sq": 0.0,
            "life_sq": 0.0,
            "price_doc": 0.0,
        },
        {
            "deal_id": -3,
            "deal_date": dt.date(2016, 7, 1),
            "full_sq": 40.0,
            "life_sq": 500.0,
            "kitch_sq": 1970.0,
        },
        {
            "deal_id": -5,
            "full_sq": 400.0,
            "life_sq": 350.0,
            "num_room": 17.0,
            "state_code": 33.0,
            "price_doc": -1.0,
        },
    ],
    "devices": [
        {"line_no": -1, "device_id": -1, "phone_brand": None, "device_model": None},
        {
            "line_no": -2,
            "device_id": -2,
            "phone_brand": "9999999",
            "device_model": "Two words 5",
        },
    ],
    "device_events": [
        {"event_id": -1, "device_id": -2},
        {"event_id": -2, "device_id": -2},
    ],
    "app_labels": [{"app_id": 7, "label_id": -1}],
    "question_pairs": [
        {
            "pair_id": -1,
            "question1": "Is this the hub?",
            "question2": "Is this the hub?",
        },
        {"pair_id": -2, "question1": SPECIAL_CHARS_TEXT, "question2": ""},
        {"pair_id": -3, "question1": "", "question2": "Is this the hub?"},
        {
            "pair_id": -4,
            "question1": "Is this the hub?",
            "question2": SPECIAL_CHARS_TEXT,
        },
        {
            "pair_id": -5,
            "question1": "What's 5kk+3k, e.g. in the U.S. on 9/11 ? I can't e-mail J.K.",
            "question2": None,
        },
    ],
    "loan_applications": [
        {
            "loan_id": "LP1",
            "applicant_income": 0,
            "coapplicant_income": 0,
            "loan_amount": 0,
            "dependents": "4",
        },
        {
            "loan_id": "LP2",
            "applicant_income": 2**31 - 1,
            "coapplicant_income": 2**31 - 1,
            "loan_amount_term": 0,
        },
        {
            "loan_id": "LP3",
            "applicant_income": 5000,
            "coapplicant_income": 0,
            "loan_amount": 36,
            "loan_amount_term": 360,
        },
        {"loan_id": "LP4", "loan_amount": None, "education": None},
    ],
    "outlet_products": [
        {
            "item_identifier": "XX1",
            "item_fat_content": "REGULAR",
            "item_visibility": 0.0,
            "item_weight": None,
        },
        {
            "item_identifier": "FD1",
            "outlet_type": "St. Mary's `corner`",
            "outlet_size": None,
        },
    ],
    "submissions": [
        {
            "file_name": "interest_e.csv",
            "listing_id": -9,
            "low": 0.0,
            "medium": 0.5,
            "high": 0.5,
            "deal_id": None,
        },
        {
            "file_name": "products_a.csv",
            "ncodpers": -1,
            "added_products": " a\tb a c d e f g h",
            "listing_id": None,
        },
        {
            "file_name": "products_b.csv",
            "ncodpers": -1,
            "added_products": None,
            "listing_id": None,
        },
    ],
    "lineitem": [
        {"l_quantity": float("nan")},
        {"l_quantity": float("inf")},
        {"l_orderkey": -1},
    ],
    "documents": [
        {"doc_id": -5, "text": SPECIAL_CHARS_TEXT},
        {"doc_id": -6, "text": ""},
    ],
    "embeddings": [
        {"vec_id": -1, "embedding": [0.5]},
        {"vec_id": -2, "embedding": [float("nan")] * 64},
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(0)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        source = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = source.to_pylist()
        edge_case_rows = [
            rows[0] | overrides for overrides in EDGE_CASE_ROWS.get(name, [])
        ]
        for row in rows:
            # Seed from the row's contents so that duplicate rows get the same changes and remain duplicates.
            row_rng = random.Random(repr(row))
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_null_columns and row_rng.random() < 0.04
                }
            )
            if row_rng.random() < 1 / 3:
                row.update(HOT_KEYS.get(name, {}))
        rows += edge_case_rows
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
