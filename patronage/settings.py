"""Runtime configuration, read from Spark properties named ``spark.patronage.<name>``."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.patronage."
DEFAULTS = {
    # Inclusive date ranges of the observation and prediction windows for customer value.
    "observation.firstDay": datetime.date(2009, 12, 1),
    "observation.lastDay": datetime.date(2010, 11, 30),
    "prediction.firstDay": datetime.date(2010, 12, 1),
    "prediction.lastDay": datetime.date(2011, 12, 9),
    # Snapshot date of the subscribers table.
    "subscribers.asOf": datetime.date(2023, 1, 1),
    # Maximum tree count, tree depth and learning rate for boosting. Each tree level takes at most one data pass.
    # Spark ML gives the first tree full weight, so deeper trees overfit from the first iteration.
    "boosting.trees": 300,
    "boosting.depth": 3,
    "boosting.rate": 0.15,
    # Stop early once the relative drop in validation loss over the last `patience` trees is below `tolerance`.
    "boosting.patience": 10,
    "boosting.tolerance": 0.001,
    # Fraction of rows sampled per tree and fraction of features considered per split.
    "boosting.rowShare": 1.0,
    "boosting.featureShare": 1.0,
    # Hyperparameter grid of depths, learning rates and tree counts.
    "tuning.depth": "2,3,4",
    "tuning.rate": "0.15,0.3",
    "tuning.trees": "10,20,40",
    # Number of alternating iterations used to fit the offer factor model.
    "factors.iterations": 50,
    # Target recall against each visitor's exact candidates. Below 1, retrieval uses an approximate index search.
    "retrieval.recall": 1.0,
    # Target recall for the historical candidate lists that train the ranker and are never served.
    "retrieval.trainingRecall": 0.95,
    # Tables whose CSV values may contain line breaks. Multiline CSV files cannot be split across tasks.
    "csv.freeTextTables": "retail_lines,item_properties",
    # Maximum draws per chain. A media model's four chains are extended until they converge or reach this limit.
    "posterior.draws": 4000,
}

SettingValue = int | float | str | datetime.date
# A callable that looks up a setting by name.
Settings = Callable[[str], SettingValue]


def parse_setting(name: str, raw_value: str) -> SettingValue:
    """Parse a setting from a string. Raises ``ValueError`` for an unknown name or an invalid value."""
    if name not in DEFAULTS:
        raise ValueError(f"unknown setting {name!r}; choose from {list(DEFAULTS)}")
    value_type = type(DEFAULTS[name])
    if value_type is str:
        return raw_value
    if value_type is datetime.date:
        return datetime.date.fromisoformat(raw_value)
    value = value_type(raw_value)
    if not value > 0 or (value_type is float and value > 1):
        raise ValueError(f"{name} cannot be {raw_value}")
    return value


def setting(spark: SparkSession, name: str) -> SettingValue:
    """Return a setting's value from the session config, or its default if unset."""
    raw_value = spark.conf.get(CONF_PREFIX + name, None)
    return DEFAULTS[name] if raw_value is None else parse_setting(name, raw_value)


def get_session_settings(spark: SparkSession) -> Settings:
    """Return a settings lookup for the session. Stages use ``Run.setting`` instead, which tracks their dependencies."""
    return partial(setting, spark)
