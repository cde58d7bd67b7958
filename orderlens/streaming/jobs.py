"""Scheduled streaming runs over a folder of extracts.

Each job streams the status-log file of the folder to the end of the input,
into a fresh folder under the cluster's shared checkpoint area, and returns
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import defaults as D
from orderlens.sources.files import shared_work_dir
from orderlens.sources.tables import Tables
from orderlens.streaming.alerts import new_order_alerts_streamed
from orderlens.streaming.hourly import hourly_confirmations
from orderlens.streaming.ingest import status_log_stream_ingest
from orderlens.streaming.refresh import order_report_refreshed


def status_log_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return status_log_stream_ingest(spark, root, shared_work_dir(spark, "status_log_ingest"))


def hourly_confirmations_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_confirmations(spark, root, shared_work_dir(spark, "hourly_confirmations"))


def new_order_alert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return new_order_alerts_streamed(spark, root, shared_work_dir(spark, "alerts"), t.order_headers)


def order_report_stream_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables.at(spark, root)
    return order_report_refreshed(
        spark, t, root, shared_work_dir(spark, "report_refresh"), D.MONTH_TO_DATE, D.HISTORY_START, D.REPORT_CLOCK
    )
