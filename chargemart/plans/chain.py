"""Nightly pipeline: stage source files, reload the star schema, then rebuild and verify summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chargemart.model import FACTS, STAGING
from chargemart.plans.ingest import load_folder
from chargemart.plans.reload import reload_star
from chargemart.plans.rules import ETL, LoadRules
from chargemart.sources import csv
from chargemart.sources.warehouse import Warehouse
from chargemart.summaries.definitions import MONTHLY_CITY
from chargemart.summaries.maintenance import read_summary, rebuild_summaries

log = logging.getLogger(__name__)


def run_chain(
    spark: SparkSession, input_folder: str, location: str, rules: LoadRules = ETL
) -> DataFrame:
    """Rebuild the warehouse at ``location`` from all CSV files in a folder.

    Each stage tags its output table with a fingerprint of the input files. If they are unchanged,
    a rerun resumes at the first incomplete stage. Returns the stored city summary.
    """
    warehouse = Warehouse(spark, location)
    run_id = f"{rules.name} of {csv.compute_folder_fingerprint(spark, input_folder)}"
    stages = {
        STAGING: lambda: load_folder(warehouse, input_folder),
        FACTS: lambda: reload_star(warehouse, warehouse.read(STAGING), rules, run_id),
        MONTHLY_CITY.name: lambda: rebuild_summaries(
            warehouse, warehouse.star(), verify=[MONTHLY_CITY.name]
        ),
    }
    is_up_to_date = True
    for output_table, stage in stages.items():
        is_up_to_date = (
            is_up_to_date and warehouse.note(output_table, "chain_run") == run_id
        )
        if is_up_to_date:
            log.info("%s is up to date", output_table)
        else:
            stage()
            warehouse.annotate(output_table, chain_run=run_id)
    return read_summary(warehouse, MONTHLY_CITY.name)
