"""Metrics reports written alongside a job's output."""

import logging

from pyspark.sql import SparkSession

from sensorferry.storage.folders import write_json

log = logging.getLogger(__name__)

REPORT_FILE = "_REPORT"


def write_report(spark: SparkSession, folder: str, **metrics: object) -> dict:
    """Log the metrics, write them as JSON to ``<folder>/_REPORT`` and return them."""
    log.info(
        "%s: %s",
        folder,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    write_json(spark, f"{folder}/{REPORT_FILE}", metrics)
    return metrics
