"""A retail dataset small enough to verify by hand: three members, three articles, six receipts and three campaigns.

Member 1 is a regular shopper, member 2 is a new trial member and member 3 has lapsed. Campaign 9 is the most recently
assigned and campaign 10 is being planned. All card numbers, codes and files are synthetic test data.
"""

from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.builders import AS_OF, days_ago, header, line, table
from tillwise.sources.schemas import RAW_TABLE_SCHEMAS

OPEN_END_DATE = date(2199, 12, 31)
BARCODES = {"tea": "g1", "soda": "g2", "kibble": "g3"}


def make_records(columns: str, *rows: tuple, **common_values: object) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_values for row in rows
    ]


def make_receipt(
    number: int, days: int, member_id: int | None, total: int, **values: object
) -> dict:
    return (
        header(
            number,
            days_ago(days),
            member_id,
            tot_sales_amt=total,
            extract_dt=days_ago(days - 1),
        )
        | values
    )


def make_sale_line(
    number: int, days: int, article: str, units: int, amount: int, **values: object
) -> dict:
    price_fields = dict.fromkeys(
        ("extended_prc_amt", "normal_prc_amt", "extended_unit_prc_amt"), amount
    )
    item_fields = {
        "article_nbr": article,
        "gtin_cd": BARCODES.get(article),
        "qty_in_units": units,
        "sales_qty": units,
    }
    return line(number, days_ago(days), **price_fields, **item_fields) | values


def make_offer(
    campaign_id: int,
    number: str,
    coupon_type: str,
    class_id: int | None,
    dollar_off: str,
    **values: object,
) -> dict:
    defaults = {
        "row_id": int(f"{campaign_id}{number}"),
        "eligible": 1,
        "promo_type": "Paper Coupon",
    }
    terms = {
        "cpn_type": coupon_type,
        "cpn_class_id": class_id,
        "cpn_dollar_off": dollar_off,
    }
    return defaults | {"experiment_id": campaign_id, "cpn_nbr": number} | terms | values


REGULAR, NEWCOMER, LAPSED = make_records(
    "mbrshp_sid mbrshp_nbr mbrshp_fee_inc mbrshp_enr_dt mbrshp_exp_dt rwds_mbr_ind club_of_frequency mail_status",
    (1, "06100000001", 55, days_ago(1000), days_ago(-100), "N", 31, "Y"),
    (2, "07200000002", 0, days_ago(100), days_ago(-265), None, None, "Y"),
    (3, "07200000003", 110, days_ago(2000), days_ago(10), "Y", 31, "N"),
    mbrshp_type_id=4,
)
FUEL = {"sales_ctgry_cd": "01", "mc_cd": "A01010001"}

SHOP_TABLES = {
    "members": [
        REGULAR
        | {
            "mail_score": 0.5,
            "mail_decile": 2,
            "auto_rnwl_ind": "N",
            "home_zip_cd": "00009",
            "usercodes": ["u1"],
        }
        | {
            "tracts": [("t1", days_ago(9), Decimal(3), None)],
            "awards": [("c1", Decimal(5), days_ago(1))] * 2,
        },
        NEWCOMER
        | {"mail_score": 0.2, "mail_decile": 6, "auto_rnwl_ind": "P", "mkt_cd": "Z1"},
        LAPSED | {"sic_cd": 9991},
    ],
    "member_history": make_records(
        "mbrshp_hist_sid mbrshp_sid eff_dt mbrshp_exp_dt mbrshp_fee_inc rwds_mbr_ind club_of_frequency",
        (1, 1, days_ago(1000), days_ago(-100), 50, "N", 31),
        (2, 2, days_ago(100), days_ago(-265), 0, "P", 32),
        exp_dt=OPEN_END_DATE,
        mbrshp_stat_cd="AM",
    ),
    "item_master": make_records(
        "gtin_cd article_nbr exp_dt ah4_cd ah5_cd ah5_desc brand mbr_facing_category",
        ("g0", "tea", days_ago(900), "drinks", "hot", "HOT DRINKS", "", "Hot Drinks"),
        (
            "g1",
            "tea",
            OPEN_END_DATE,
            "drinks",
            "hot",
            "HOT DRINKS",
            "Leaf",
            "Hot Drinks",
        ),
        (
            "g2",
            "soda",
            OPEN_END_DATE,
            "drinks",
            "cold",
            "COLD DRINKS",
            "Fizz",
            "Cold Drinks",
        ),
        ("g3", "kibble", OPEN_END_DATE, "pets", "dog", "PET FOOD", "Woof", "Pets"),
    ),
    "exclusion_rules": [(1, "AH4", "pets", "exclude", "SENSITIVE", "PET", None)],
    "receipt_headers": [
        make_receipt(1, 350, 1, 30),
        make_receipt(2, 98, 1, 10),
        make_receipt(3, 98, 2, 60, extract_dt=AS_OF),
        *[make_receipt(4, 0, 1, 60)] * 2,
        make_receipt(5, 0, 1, 25, sales_channel_id="60"),
        make_receipt(6, 14, None, 10_000, sales_channel_id="60"),
    ],
    "receipt_lines": [
        make_sale_line(1, 350, "tea", 2, 30),
        make_sale_line(
            2, 98, "tea", 1, 10, discount_type_cd="ZPAP", reduction_amt=2, offer_id="p1"
        ),
        make_sale_line(3, 98, "soda", 3, 20),
        make_sale_line(3, 98, "kibble", 1, 40, purch_dtl_id=2),
        *[make_sale_line(4, 0, "soda", 1, 60)] * 2,
        make_sale_line(5, 0, "gas", 1, 25, **FUEL),
        make_sale_line(6, 14, "gas", 1, 10_000, **FUEL),
    ],
    "receipt_payments": [
        (1, 1, 1, "CASH", None, 30),
        (2, 1, 1, "CPN", "007", 3),
        (2, 2, 1, "CASH", None, 7),
        *[(4, 1, 1, "CREDIT", None, 60)] * 2,
        (99, 1, 1, "CASH", None, 1),
    ],
    "email_events": make_records(
        "first_send_date first_open_date open_total",
        (days_ago(20), days_ago(19), 1),
        (days_ago(10), None, 0),
        mbrshp_nbr="06100000001",
    ),
    "coupon_events": make_records(
        "usercode",
        ("u1",),
        ("u9",),
        eventtype="Activation",
        eventdatetime=datetime(2026, 2, 25, 23, 59),
    ),
    "campaign_cells": make_records(
        "cell_id experiment_id channel inhome_date ctrl_flag longitudinal_id estimated_share construct_id segment_id",
        (80, 8, "app", date(2026, 2, 1), 0, 1, None, None, None),
        (90, 9, "booklet", date(2026, 3, 11), 0, 1, 0.5, None, None),
        (91, 9, "booklet", date(2026, 3, 12), 1, None, 0.1, None, None),
        (100, 10, "postcard", date(2026, 3, 25), 0, None, None, "A", "tenured"),
        (101, 10, "postcard", date(2026, 3, 25), 0, None, None, "B", None),
        is_primary=1,
    ),
    "campaign_offers": [
        make_offer(8, "11", "article", 1, "1", article_list="tea"),
        make_offer(
            9,
            "11",
            "article",
            1,
            "2",
            article_list="tea",
            price_range="8-9",
            cpn_dollar_threshold=20,
        )
        | {"cpn_start": "3/11/2026", "cpn_end": "3/31/2026"},
        make_offer(9, "12", "article", 2, "$3", article_list="kibble"),
        make_offer(9, "13", "category", 3, "x", ah5_list="cold")
        | {"closure_priority": 1, "closure_ah5_list": "cold", "closure_window": 4},
        make_offer(10, "21", "article", 1, "1", article_list="tea"),
        make_offer(10, "22", "article", 4, "2", article_list="soda"),
        make_offer(10, "23", "category", 5, "3", ah5_list="cold"),
        make_offer(10, "24", "basket", None, "5", cpn_dollar_threshold=50),
        make_offer(10, "25", "basket", None, "10", cpn_dollar_threshold=100),
    ],
    "offer_assignments": make_records(
        "experiment_id cell_id mbrshp_sid slot_nbr cpn_nbr is_backfill mail_flag",
        (8, 80, 1, 1, "11", 0, 1),
        (8, 80, 3, 1, "11", 0, 1),
        *[(9, 90, 1, 1, "11", 0, 1)] * 2,
        (9, 90, 1, 2, "12", 1, 1),
        (9, 90, 1, 3, "A", 0, 1),
        (9, 91, 2, 1, "13", 0, 0),
        (9, 91, 2, 2, "13", 0, 0),
    ),
}

EXTERNAL_FILES = {
    "sales_control": [
        "grain,subject,scope,control_sales,control_receipts",
        "day,2026-02-28,all,85,2",
        "day,2025-11-22,all,100,2",
    ],
    "payment_control": [
        "grain,subject,control_amount",
        "day_tender,2026-02-28|CREDIT,120",
        "day_tender,2025-11-22|CASH,7.5",
        "member,1,100",
    ],
    "line_row_control": [
        "purch_hdr_id|purch_dtl_id|purch_dt|article_nbr|discount_type_cd|sales_qty|extended_prc_amt",
        "4|1|2026-02-28|soda||1|61",
        "77|1|2026-02-28|tea||1|1",
    ],
    "payment_row_control": [
        "purch_hdr_id|purch_pymt_seq_id|mbrshp_sid|control_cpn_nbr|control_amount",
        "2|1|1|7|3.2",
        "4|1|1||-60",
        "99|1|1||",
    ],
    "returned_mail": ["1 90 12 11 0 0 0 0 0", "torn record"],
    "printed_mail": [
        "mbrshp_sid,cell_id,cpn13,cpn15,cpn18,cpn19,cpn20,cpn21",
        "1,90,B,11,2,Hot Drinks,0,972",
        "2,91,C,0,0,,0,72",
    ],
}


def write_files(data_dir: Path, files: Mapping[str, list[str]]) -> str:
    for feed, lines in files.items():
        (data_dir / feed).mkdir(parents=True)
        (data_dir / feed / "part.txt").write_text(
            "".join(f"{text}\n" for text in lines)
        )
    return str(data_dir)


def write_shop(spark: SparkSession, data_dir: Path, **extra_rows: list) -> str:
    """Write the raw tables, including any extra rows, and the external feed files to `data_dir`."""
    for name, schema in RAW_TABLE_SCHEMAS.items():
        df = table(spark, schema, SHOP_TABLES[name] + extra_rows.get(name, []))
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return write_files(data_dir, EXTERNAL_FILES)
