"""Find bots in advertising click logs."""

from __future__ import annotations

import datetime as dt
import logging
from argparse import ArgumentParser as Parser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clicksieve.cli import commands
from clicksieve.cli.options import (
    add_key_value_option,
    add_common_options,
    add_event_store_options,
    add_live_options,
    add_logs_option,
    add_output_option,
    add_settings_options,
    add_spool_options,
    add_store_options,
    add_tables_option,
    add_topic_options,
)
from clicksieve.plans import catalog
from clicksieve.session import build_session
from clicksieve.sources import synthetic
