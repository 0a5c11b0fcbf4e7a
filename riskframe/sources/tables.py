"""Declared schemas of the input tables and a reader that enforces them.

Every job reads through :func:`read_table`, so a file whose columns drift
from the declared types fails at the scan instead of deep inside a job, and
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BORROWER = (
    "grade STRING, sub_grade STRING, loan_amnt DOUBLE, funded_amnt DOUBLE, "
    "term_months BIGINT, int_rate DOUBLE, installment DOUBLE, emp_length STRING, "
    "emp_title STRING, home_ownership STRING, annual_inc DOUBLE, "
    "annual_inc_joint DOUBLE, verification_status STRING, purpose STRING, "
    "initial_list_status STRING, application_type STRING, pymnt_plan STRING, "
    "earliest_cr_line DATE, dti DOUBLE, dti_joint DOUBLE, revol_bal DOUBLE, "
    "revol_util STRING, num_rev_accts DOUBLE, bc_open_to_buy DOUBLE, bc_util DOUBLE, "
    "percent_bc_gt_75 DOUBLE, delinq_2yrs DOUBLE, fico_range_low DOUBLE, "
    "fico_range_high DOUBLE, inq_last_6mths DOUBLE, open_acc DOUBLE, num_sats DOUBLE, "
    "pub_rec DOUBLE, total_acc DOUBLE, num_accts_ever_120_pd DOUBLE, mort_acc DOUBLE, "
    "tot_cur_bal DOUBLE, pub_rec_bankruptcies DOUBLE, collections_12_mths_ex_med DOUBLE, "
    "acc_now_delinq DOUBLE, tot_coll_amt DOUBLE, total_rev_hi_lim DOUBLE, "
    "avg_cur_bal DOUBLE, chargeoff_within_12_mths DOUBLE, pct_tl_nvr_dlq DOUBLE, "
    "tax_liens DOUBLE, tot_hi_cred_lim DOUBLE, policy_code DOUBLE, "
    "verification_status_joint STRING, borrower_desc STRING"
)

_DDL = {
    "loan_tape": "loan_id BIGINT, loan_status STRING, issue_d DATE, " + _BORROWER,
    "loan_applications": "app_id BIGINT, received_at TIMESTAMP, " + _BORROWER,
    "loan_history": (
        "loan_id BIGINT, period BIGINT, period_end DATE, period_end_lstat STRING, "
        "balance DOUBLE, amount_paid DOUBLE"
    ),
    "loan_recoveries": (
        "recovery_id BIGINT, loan_id BIGINT, received_d DATE, recovered DOUBLE, collection_fee DOUBLE"
    ),
    "bad_loan_ids": "loan_id BIGINT, reason STRING",
    "market_daily": (
        "series_id STRING, trade_date DATE, vol DOUBLE, price DOUBLE, volume BIGINT"
    ),
    "order_log": (
        "seq BIGINT, account BIGINT, ts TIMESTAMP, type_name STRING, symbol STRING, "
        "sec_type STRING, exch STRING, prim_exch STRING, curr STRING, "
        "order_type STRING, action STRING, time_in_force STRING, quantity BIGINT, "
        "price DOUBLE, client_tag STRING"
    ),
    "broker_messages": (
        "msg_id BIGINT, ts TIMESTAMP, account BIGINT, type_name STRING, "
        "order_ref BIGINT, code BIGINT, payload STRING"
    ),
    "curve_params": (
        "curve_id BIGINT, family STRING, param_1 DOUBLE, param_2 DOUBLE, "
        "lo DOUBLE, hi DOUBLE, points BIGINT"
    ),
}

_TYPES = {
    "BIGINT": LongType(),
    "DATE": DateType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
}


def _schema(columns: str) -> StructType:
    """StructType from 'name TYPE, ...' with the flat types the tables use."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern a file stream source accepts for table ``name``.

    File stream sources need a folder or a glob; a one-character class turns
    a single-file table into a glob without matching anything else.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
