"""Explicit schemas for the raw tables, with columns in storage order. Schemas are never inferred."""

RECEIPT_HEADERS = """
    purch_hdr_id bigint, extract_dt date, mbrshp_sid bigint, site_nbr bigint, purch_dt date,
    sales_channel_id string, tot_sales_amt decimal(11,2), tax_amt decimal(11,2), purchase_tm string"""

RECEIPT_LINES_SCHEMA = """
    purch_hdr_id bigint, purch_dtl_id int, purch_dt date, gtin_cd string, article_nbr string, mc_cd string,
    extended_prc_amt decimal(11,2), extended_unit_prc_amt decimal(11,2), sales_qty decimal(9,3),
    sales_uom string, qty_in_units int, normal_prc_amt decimal(11,2), reduction_amt decimal(11,2),
    discount_type_cd string, voided_flag string, sales_ctgry_cd string, return_ind string, offer_id string"""

RECEIPT_PAYMENTS_SCHEMA = """
    purch_hdr_id bigint, purch_pymt_seq_id int, mbrshp_sid bigint, tender_type_cd string, cpn_nbr string,
    sales_pymt_amt decimal(9,2)"""

ITEM_MASTER_SCHEMA = """
    gtin_cd string, article_nbr string, exp_dt date, eff_dt date, article_desc string, mch3_cd string,
    mch3_desc string, mc_cd string, ah4_cd string, ah4_desc string, ah5_cd string, ah5_desc string,
    ah6_desc string, brand string, mbr_facing_category string"""

MEMBER_MASTER_SCHEMA = """
    mbrshp_sid bigint, mbrshp_exp_dt date, mbrshp_nbr string, mbrshp_type_id int,
    mbrshp_fee_inc decimal(5,2), mbrshp_enr_dt date, mbrshp_rnwl_dt date, rwds_mbr_ind string,
    club_of_frequency bigint, mkt_cd string, auto_rnwl_ind string, home_zip_cd string, sic_cd int,
    grp_affil_id string, mbr_prmry_sid bigint, mbr_free_sup_ind string, member_age int,
    household_income string, mail_status string, mail_score decimal(5,4), mail_decile int, fhh_ind string"""

TRACT_SCHEMA = "tract string, updated date, club_distance decimal(6,2), rival_distance decimal(6,2)"
AWARD_SCHEMA = "cert_nbr string, amount decimal(9,2), issue_dt date"

MEMBERS_SCHEMA = f"""{MEMBER_MASTER_SCHEMA},
    usercodes array<string>, tracts array<struct<{TRACT_SCHEMA}>>, awards array<struct<{AWARD_SCHEMA}>>"""

MEMBER_HISTORY_SCHEMA = """
    mbrshp_hist_sid bigint, mbrshp_sid bigint, eff_dt date, exp_dt date, mbrshp_stat_cd string,
    mbrshp_exp_dt date, mbrshp_rnwl_dt date, mbrshp_fee_inc decimal(5,2), rwds_mbr_ind string,
    club_of_frequency bigint"""

EMAIL_EVENTS_SCHEMA = """
    mbrshp_nbr string, mail_id string, email_subject string, first_send_date date, send_total int,
    bounce_total int, first_open_date date, last_open_date date, open_total int, first_click_date date,
    click_total int, unsub_total int"""

COUPON_EVENTS_SCHEMA = """
    usercode string, eventdatetime timestamp_ntz, eventtype string, offerid string, offeractivedate date,
    offerexpirydate date, offervalue decimal(7,2), appcode string"""

CAMPAIGN_OFFERS_SCHEMA = """
    row_id bigint, experiment_id bigint, cpn_nbr string, cpn_type string, cpn_class_id bigint,
    cpn_desc string, cpn_start string, cpn_end string, cpn_dollar_off string,
    cpn_dollar_threshold decimal(9,2), cpn_qty_threshold int, promo_type string, eligible int,
    price_range string, article_list string, ah4_list string, ah5_list string, closure_priority int,
    closure_ah5_list string, closure_window int, min_share decimal(5,4), max_share decimal(5,4),
    equivalent_cpn_nbr string"""

CAMPAIGN_CELLS_SCHEMA = """
    cell_id bigint, experiment_id bigint, channel string, cell_name string, inhome_date date,
    construct_id string, segment_id string, sorting_order int, cell_size decimal(12,4),
    estimated_share decimal(5,4), ctrl_flag int, longitudinal_id bigint, is_primary int, force_flag string"""

OFFER_ASSIGNMENTS_SCHEMA = """
    mbrshp_sid bigint, experiment_id bigint, cell_id bigint, slot_nbr int, cpn_nbr string, is_backfill int,
    mail_flag int"""

EXCLUSION_RULES_SCHEMA = """
    rule_id bigint, category_type string, category_cd string, include_or_exclude string,
    exclusion_type string, exclusion_subtype string, season_months array<int>"""

SALES_CONTROL_SCHEMA = "grain string, subject string, scope string, control_sales decimal(18,2), control_receipts bigint"
PAYMENT_CONTROL_SCHEMA = "grain string, subject string, control_amount decimal(18,2)"

LINE_ROW_CONTROL_SCHEMA = """
    purch_hdr_id bigint, purch_dtl_id int, purch_dt date, article_nbr string, discount_type_cd string,
    sales_qty decimal(9,3), extended_prc_amt decimal(11,2)"""

PAYMENT_ROW_CONTROL_SCHEMA = """
    purch_hdr_id bigint, purch_pymt_seq_id int, mbrshp_sid bigint, control_cpn_nbr string,
    control_amount decimal(11,2)"""

RAW_TABLE_SCHEMAS = {
    "receipt_headers": RECEIPT_HEADERS,
    "receipt_lines": RECEIPT_LINES_SCHEMA,
    "receipt_payments": RECEIPT_PAYMENTS_SCHEMA,
    "item_master": ITEM_MASTER_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "member_history": MEMBER_HISTORY_SCHEMA,
    "email_events": EMAIL_EVENTS_SCHEMA,
    "coupon_events": COUPON_EVENTS_SCHEMA,
    "campaign_offers": CAMPAIGN_OFFERS_SCHEMA,
    "campaign_cells": CAMPAIGN_CELLS_SCHEMA,
    "offer_assignments": OFFER_ASSIGNMENTS_SCHEMA,
    "exclusion_rules": EXCLUSION_RULES_SCHEMA,
}
